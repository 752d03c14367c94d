"""Small landed tables with edge-case rows and skewed keys.

All data is synthetic, including names, phone numbers, email addresses and the deliberately
malformed JSON and CSV. Lead, contact, company, phone, birthday, manager and day each have one hot
key that accounts for about a third of their rows.
"""

import json
import os
import random
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadmill.plans.slots import PAY_KIND, PAY_METHOD, PAYMENTS, PLANS
from leadmill.settings import (
    BOOKED_ON,
    CONSULTED_ON,
    LOST_STATUS_ID,
    MANAGER,
    PRIMARY_SEGMENT,
    REPEAT_SEGMENT,
    REPORT_DAY,
    SEGMENT,
    SEGMENTS,
    SOURCES,
    TREATED_ON,
    WON_STATUS_ID,
)
from leadmill.sources.csv_export import BYTE_ORDER_MARK
from leadmill.sources.landed import SCHEMAS

MANAGERS = ["Анна", "Анна ", "Борис <стажёр> & Ко", "Вера", "Глеб"]
REPORT_NOON = 1_705_309_200

_NAMES = [
    "Ёлкина Анна",
    "елкина  анна",
    "Елкина Ана",
    "Щукин-Ъ Юрий",
    "ЩУКИН ЮРИЙ",
    "!!!",
    "",
    "Ян",
]
_TEXTS = [
    "a;b",
    'say "hi"',
    "line\nbreak",
    " padded ",
    "back\\slash",
    "🙂",
    "2024/02/03 10:00",
]
_AMOUNTS = [
    "100",
    "100.0",
    "250.55",
    "-40",
    "0",
    "1500,50",
    "900 руб",
    " 7",
    "0.1",
    "0.2",
    "12\n",
]
_VALUES = [
    *[
        None,
        "",
        " ",
        "0",
        0,
        0.0,
        False,
        True,
        [],
        {},
        [1],
        {"name": "x"},
        5.0,
        12.7,
        -1.9,
        -0.5,
    ],
    *[
        "12.7",
        "007",
        "-5",
        "word",
        "2024.02.30",
        "2024.02.03",
        253_402_300_000,
        -86_400,
        *_TEXTS,
    ],
]
_FIELDS = [
    ("lead", "Первичка/Вторичка", "select", None),
    ("lead", "Причина обращения", "MultiSelect", None),
    ("lead", "Дата оплаты 1", "date", None),
    ("lead", "Сумма оплаты 1", "numeric", None),
    ("lead", "Дата оплаты 2", "date_time", None),
    ("lead", "Сумма оплаты 2", "price", None),
    ("lead", "Дозакрытие", "checkbox", None),
    ("lead", "utm_source", "tracking_data", None),
    ("lead", "UTM_SOURCE", "text", None),
    ("lead", "Source phone", "text", None),
    ("lead", "Оценка", "numeric", None),
    ("lead", None, None, None),
    ("lead", None, "textarea", None),
    ("contact", "Телефон", "multitext", "PHONE"),
    ("contact", "Email", "multitext", "EMAIL"),
    ("contact", "Дата рождения", "birthday", "BIRTHDAY"),
    ("company", "Web", "url", None),
]
_WIDE_TEXTS = (
    """name responsible_user created_by updated_by tags pipeline etap_sdelki klinika
    contacts_0_responsible_user lead_pervichkavtorichka lead_tip_obraschenija
    lead_prichina_obraschenija lead_klinika lead_konsdoktor_perv_doktor lead_prichina_zakrytija_op
    lead_komment_k_prichine_op lead_kommentarij lead_utm_source lead_utm_source__2 lead_utm_medium
    lead_utm_campaign lead_ostatok_k_oplate lead_ostatok_k_oplate__2""".split()
)
_WIDE_DATES = [
    "created_at",
    "updated_at",
    "closed_at",
    BOOKED_ON,
    CONSULTED_ON,
    TREATED_ON,
]

WIDE_SCHEMA = ", ".join(
    [
        "id bigint, source string, price double, status_id bigint, contacts_0_id bigint",
        "lead_dozakrytie boolean",
        *[f"{name} string" for name in _WIDE_TEXTS],
        *[f"{name} date" for name in _WIDE_DATES],
        *[
            f"{name} date"
            for group in (PAYMENTS, PLANS)
            for name in group.columns(group.day)
        ],
        *[
            f"{name} string"
            for group in (PAYMENTS, PLANS)
            for name in group.columns(group.amount)
        ],
        *[
            f"{n} string"
            for p in (PAY_METHOD | PAY_KIND).values()
            for n in PAYMENTS.columns(p)
        ],
    ]
)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write landed tables as Parquet. Columns omitted from a row are written as null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(table, WIDE_SCHEMA)))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_export_file(
    path: Path,
    text: str,
    modified_at: str = "2024-01-15 19:00",
    encoding: str = "utf-8-sig",
) -> None:
    """Write a CSV file and set its modification time to `modified_at` (UTC)."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding, newline="")
    epoch = datetime.fromisoformat(f"{modified_at}Z").timestamp()
    os.utime(path, (epoch, epoch))


def format_csv_line(cells: Iterable[str]) -> str:
    return ";".join('"' + cell.replace('"', '""') + '"' for cell in cells)


def make_export_rows(*files: tuple[str, str, list[str]]) -> list[dict]:
    """Build `export_lines` rows from one (source, UTC modification time, lines) tuple per file."""
    rows = [
        {
            "file_id": file_id,
            "source": source,
            "modified_at": datetime.fromisoformat(f"{modified_at}+00:00"),
            "line_no": line_no,
            "line_text": text,
        }
        for file_id, (source, modified_at, lines) in enumerate(files)
        for line_no, text in enumerate(lines)
    ]
    return _add_row_numbers("line_id", rows)


class EdgeCaseTableGenerator(random.Random):
    """Generates random rows for all landed tables from a single seed."""

    def tables(self) -> dict[str, list[dict]]:
        def replicate_per_source(rows: list[dict]) -> list[dict]:
            return [{"source": source, **row} for source in SOURCES for row in rows]

        stages = product([101, 201, 203], [1, 2, WON_STATUS_ID])
        fields = [
            {
                "entity": entity,
                "field_id": field_id,
                "name": name,
                "field_type": field_type,
            }
            for field_id, (entity, name, field_type, _) in enumerate(_FIELDS, 1)
        ]
        wide_leads = [self.wide_lead(index) for index in range(240)]
        return {
            "lead_docs": _add_row_numbers("doc_id", [self.lead() for _ in range(400)]),
            "lead_pages": _add_row_numbers("page_id", [self.page() for _ in range(90)]),
            "crm_contacts": _add_row_numbers(
                "doc_id", [self.party("contact", 120) for _ in range(170)]
            ),
            "crm_companies": _add_row_numbers(
                "doc_id", [self.party("company", 40) for _ in range(50)]
            ),
            "crm_users": replicate_per_source(
                [{"id": n, "name": m} for n, m in enumerate([*MANAGERS, None])]
            ),
            "crm_funnels": replicate_per_source(
                [{"id": 101, "name": "Продажи"}, {"id": 201, "name": None}]
            ),
            "crm_stages": replicate_per_source(
                [{"pipeline_id": f, "id": s, "name": f"{s}"} for f, s in stages]
            ),
            "field_catalog": _add_row_numbers(
                "entry_no", self.sample(replicate_per_source(fields), 2 * len(fields))
            ),
            "export_lines": self.export_lines(),
            "wide_leads": wide_leads + wide_leads[:20] + wide_leads[:1] * 30,
            "fact_history": _add_row_numbers(
                "fact_index", [self.fact() for _ in range(200)] * 2
            ),
            "roster": _add_row_numbers(
                "line_no", [self.roster_line() for _ in range(14)]
            ),
        }

    def maybe(self, value, probability: float = 0.88):
        return value if self.random() < probability else None

    def any_of(self, *values):
        return self.maybe(self.choice(values))

    def skewed_id(self, max_id: int) -> int:
        return 1 if self.random() < 0.45 else self.randint(0, max_id)

    def source(self) -> str:
        return "spb" if self.random() < 0.8 else "msc"

    def some(self, make_item: Callable[[], Any], max_items: int) -> list | None:
        return self.maybe(
            [self.maybe(make_item(), 0.95) for _ in range(self.randint(0, max_items))]
        )

    def links(self, max_id: int, max_items: int) -> list | None:
        return self.some(lambda: {"id": self.maybe(self.skewed_id(max_id))}, max_items)

    def epoch(self) -> int:
        return REPORT_NOON + self.choice([900, 1_800, 86_400, 604_800]) * self.randint(
            -25, 3
        )

    def day(self) -> date:
        return REPORT_DAY + timedelta(self.choice([0, 1, 1, 30]) * self.randint(-12, 2))

    def value(self, field_name: str | None):
        values_by_prefix = {
            "Пер": self.choice(SEGMENTS),
            "Дата о": self.choice([int, str])(self.epoch()),
            "Дата р": self.choice([-86_400, -86_400, 777]),
            "Сум": self.choice([*_AMOUNTS, 300, 19.99]),
            "Тел": self.choice(["+7 (900) 000-{:04}", "8900000{:04}"]).format(
                self.skewed_id(90)
            ),
            "Ema": self.choice(["p{}@example.org", " P{}@Example.org"]).format(
                self.randint(1, 90)
            ),
        }
        matches = [
            value
            for prefix, value in values_by_prefix.items()
            if (field_name or "").startswith(prefix)
        ]
        return matches[0] if matches and self.random() < 0.85 else self.choice(_VALUES)

    def entries(self, entity: str) -> list | None:
        def make_entry() -> dict:
            catalog_id = self.choice(
                [n for n, field in enumerate(_FIELDS, 1) if field[0] == entity]
            )
            _, name, _, code = _FIELDS[catalog_id - 1]

            def make_value() -> dict:
                value_json = json.dumps(
                    self.value(name), separators=(",", ":"), ensure_ascii=False
                )
                return {
                    "value_json": self.maybe(value_json, 0.97),
                    "enum_id": self.any_of(0, 7, None),
                }

            field_id = self.choice([catalog_id] * 20 + [None, 0, 99])
            values = self.some(make_value, 2)
            return {
                "field_id": field_id,
                "field_name": name,
                "field_code": code,
                "vals": values,
            }

        return self.some(make_entry, 30 if entity == "lead" else 8)

    def lead(self) -> dict:
        return {
            "fetched_at": datetime(2024, 1, 15),
            "source": self.source(),
            "id": self.skewed_id(70),
            "name": self.any_of(*_TEXTS, ""),
            "price": self.any_of(0.0, 0.0, 1500.5, 12_000_000.0),
            **{
                name: self.any_of(0, 1, 1, 1, 2, 5, 9)
                for name in ("created_by", "updated_by")
            },
            "responsible_user_id": self.any_of(0, 2, 3, 3, 3, 5, 9),
            "created_at": self.any_of(0, -5, REPORT_NOON, self.epoch(), self.epoch()),
            "updated_at": self.epoch(),
            "closed_at": self.any_of(0, None, self.epoch(), 10**12),
            "pipeline_id": self.any_of(0, 101, 201, 201, 201, 203),
            "status_id": self.any_of(0, 1, 1, 2, WON_STATUS_ID, LOST_STATUS_ID),
            "custom_fields_values": self.entries("lead"),
            "tags": self.some(lambda: {"name": self.any_of("vip", "сайт")}, 2),
            "contacts": self.links(130, 3),
            "companies": self.links(45, 1),
        }

    def party(self, entity: str, max_id: int) -> dict:
        return {
            "source": self.source(),
            "id": self.randint(0, max_id) or 1,
            "name": self.any_of(*_NAMES, *_NAMES[:1] * 6),
            "responsible_user_id": self.any_of(0, 1, 2, 9),
            "custom_fields_values": self.entries(entity),
            "companies": self.maybe(self.links(45, 2), 0.6),
        }

    def page(self) -> dict:
        leads = [self.page_lead() for _ in range(self.randint(0, 5))]
        body = json.dumps(
            {"_embedded": {"leads": leads + self.choice([[], [], [5, None, "{}"]])}}
        )
        malformed_bodies = [
            body[:-3],
            body + " x",
            body + "}",
            "",
            "null",
            "[]",
            '{"_embedded":{"leads":1}}',
        ]
        return {
            "source": self.source(),
            "crawl_id": self.skewed_id(6),
            "page_no": self.randint(0, 12),
            "fetched_at": datetime(2024, 1, 15),
            "http_status": self.choice([200] * 10 + [204, 429]),
            "body": body if self.random() < 0.8 else self.any_of(*malformed_bodies),
        }

    def page_lead(self) -> dict:
        def to_api_value(item: dict) -> dict:
            return {
                "value": json.loads(item["value_json"] or "0"),
                "enum_id": item["enum_id"],
            }

        def to_api_entry(entry: dict) -> dict:
            values = [item and to_api_value(item) for item in entry.pop("vals") or []]
            return entry | {"values": values}

        lead = self.lead()
        del lead["fetched_at"], lead["source"]
        lead["_embedded"] = self.maybe(
            {n: lead.pop(n) for n in ("tags", "contacts", "companies")}
        )
        lead["custom_fields_values"] = [
            e and to_api_entry(e) for e in lead["custom_fields_values"] or []
        ]
        if self.random() < 0.5:
            lead[self.choice(list(lead))] = self.choice(["7", 7.0, False, {"a": 1}])
        return {name: value for name, value in lead.items() if self.random() < 0.97}

    def export_lines(self) -> list[dict]:
        column_values = {
            "id": [str(lead_id) for lead_id in range(12)],
            "name": _TEXTS,
            "price": ["5", "1e3", " -2.5", "7."],
            "responsible_user": MANAGERS,
            "created_at": [
                "2024-01-15",
                "2024-01-15",
                "2024-02-30",
                "2024-01-15 10:00",
                "",
            ],
            "klinika": ["МСК"],
            "lead_PervichkaVtorichka": SEGMENTS,
            "lead_Data_oplaty_1": ["2024-01-15", "", "soon"],
            "lead_Summa_oplaty_1": ["", *_AMOUNTS],
            "lead_utm_source": ["maps", ""],
            "lead_UTM_SOURCE": ["MAPS", '";"'],
            "source": ["1", "99999999999999999999"],
            "flag": ["TRUE", "false", "", "no"],
            "a.b`c": ["1", ""],
        }

        def make_lines(n_records: int) -> list[str]:
            header = self.sample(list(column_values), len(column_values)) + self.sample(
                list(column_values), 1
            )
            header = [
                name
                for name in header
                if name not in self.sample(list(column_values)[9:], 1)
            ]
            rows = [
                format_csv_line(self.choice(column_values[name]) for name in header)
                for _ in range(n_records)
            ]
            malformed_rows = [
                self.choice([row[:-1], row + ';""', row + "\n", ""]) for row in rows[:3]
            ]
            return [
                self.choice(["", BYTE_ORDER_MARK]) + format_csv_line(header),
                *rows,
                *malformed_rows,
            ]

        return make_export_rows(
            ("spb", "2024-01-11 21:00", make_lines(0)),
            ("spb", "2024-01-14 20:59", make_lines(15)),
            ("msc", "2024-01-13 21:00", make_lines(15)),
            ("spb", "2024-01-14 21:00", make_lines(15)),
            ("spb", "2024-01-15 20:59", make_lines(15)),
            ("msc", "2024-01-15 12:00", make_lines(15)),
            ("msc", "2024-01-15 13:00", make_lines(0)),
        )

    def wide_lead(self, index: int) -> dict:
        lead = {name: self.any_of(*_TEXTS[:4], " ", "", "A;B") for name in _WIDE_TEXTS}
        lead |= {name: self.maybe(self.day()) for name in _WIDE_DATES}
        for group in (PAYMENTS, PLANS):
            for slot in self.sample(range(1, group.count + 1), self.randint(0, 4)):
                lead[group.day.format(slot)] = self.maybe(self.day())
                lead[group.amount.format(slot)] = self.any_of(*_AMOUNTS)
                lead[f"lead_tip_oplaty_{slot}"] = self.any_of("карта", "наличные")
        return lead | {
            "id": index // 2,
            "source": SOURCES[index % 2],
            "price": self.any_of(0.0, 100.0, 350.555),
            "status_id": self.any_of(1, WON_STATUS_ID, LOST_STATUS_ID),
            "contacts_0_id": self.maybe(self.skewed_id(60)),
            "lead_dozakrytie": self.any_of(True, False),
            "lead_ostatok_k_oplate": self.any_of(*_AMOUNTS, None, None),
            "lead_ostatok_k_oplate__2": self.any_of(*_AMOUNTS),
            MANAGER: self.any_of(*MANAGERS, *MANAGERS[3:4] * 3),
            SEGMENT: self.any_of(
                PRIMARY_SEGMENT,
                PRIMARY_SEGMENT,
                PRIMARY_SEGMENT,
                REPEAT_SEGMENT,
                "первичка",
            ),
        }

    def fact(self) -> dict:
        return {
            "fact_date": self.day(),
            "id": self.any_of(1, 2, 3),
            MANAGER: self.any_of(*MANAGERS),
            SEGMENT: self.any_of(
                PRIMARY_SEGMENT,
                PRIMARY_SEGMENT,
                PRIMARY_SEGMENT,
                REPEAT_SEGMENT,
                "другое",
            ),
            "oplata_summa": self.any_of(0.1, 0.2, -0.3, 1000.005, 12_000_000.0),
            "oplata_credit_summa": self.any_of(0.0, 50.5, None, None),
            "leads_with_summa": self.any_of(0, 1, 2),
            "leads_count": self.any_of(1, 3),
            "conversion": self.any_of(0.0, 33.35, 66.6),
        }

    def roster_line(self) -> dict:
        return {
            "manager": self.choice([*MANAGERS[:4], "Никто"]),
            "clinic": self.choice(["A", "B", "b"]),
            "chat_id": self.any_of(-100, -100, -200),
            "monthly_plan": self.any_of(0.0, 800.0, 10_000.0),
        }


def _add_row_numbers(column: str, rows: list[dict]) -> list[dict]:
    return [row | {column: row_number} for row_number, row in enumerate(rows, 1)]
