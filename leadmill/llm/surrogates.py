"""Pseudonymize personal data with keyed, format-preserving surrogates.

A surrogate is generated from a keyed hash of the entity. It preserves the entity's type, script and
format, a name's gender, and valid check digits. Across the whole corpus:

- every mention of an entity gets the same surrogate, regardless of case or punctuation;
- different entities get different surrogates;
- no surrogate is a real entity in the corpus, except that common given names are permuted.

These guarantees are checked in Spark on the distinct entities, and colliding surrogates are
regenerated. At that stage an entity is a single row, even if a third of the documents mention it.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    element_at,
    explode,
    get,
    lit,
    lower,
    make_valid_utf8,
    mode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from leadmill.llm.batches import flat_map_rows
from leadmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    rewrite_texts,
    store,
    select_keyed_texts,
    join_findings,
)
from leadmill.llm.entities import find_mentions
from leadmill.llm.look_alikes import generate_surrogate
from leadmill.llm.names import SURNAME_SUFFIX_PATTERN, GIVEN_NAMES, NamePart
from leadmill.llm.spans import bind_once
from leadmill.operators.skew import lookup_join

_ENTITY_KEY_COLUMNS = ["kind", "value"]
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_WORD_PATTERN = r"(?U)\b[^\W\d_]++(?:['’](?!s\b)[^\W\d_]++)*+"
# Cap on candidates per entity per round. The number grows each round while an entity collides.
_MAX_ATTEMPTS = 256


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Return all documents with personal data replaced by surrogates.

    If no `key` is given, one is derived from all entities in the corpus: reruns are deterministic,
    but surrogates change with the corpus. Pass a secret key to keep them stable across corpora.

    Null texts and texts without personal data are unchanged. Duplicate rows get the same result,
    and empty input gives empty output. The time per text is linear in its length.
    """
    return rewrite_texts(docs, _build_replacements(docs, key), _apply_replacements)


def surrogate_report(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Return `doc_id`, the new `text`, `n_replaced` and the sorted `kinds` for each input row."""
    joined, findings = join_findings(
        docs.select("doc_id", "text"), _build_replacements(docs, key)
    )
    return joined.select(
        "doc_id",
        when(findings.isNull(), col("text"))
        .otherwise(_apply_replacements(findings))
        .alias("text"),
        coalesce(array_size(findings["edits"]), lit(0)).alias("n_replaced"),
        coalesce(findings["kinds"], array()).alias("kinds"),
    )


def detect_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention, with `doc_id`, `digest`, `kind`, `value` and its `surface` form.

    `start` and `end` are the surface's byte offsets, and `slots` the value's positions within it.
    Name parts are joined back to the corpus so that their standalone mentions are also detected.
    """
    texts = select_keyed_texts(docs).where(col("text").isNotNull())
    mentions = store(_extract_mentions(texts))
    name_parts = mentions.groupBy("lemma").agg(
        F.max(struct("lemma", *_ENTITY_KEY_COLUMNS)).alias("part")
    )
    name_parts = store(name_parts.where(col("lemma").isNotNull()))
    if name_parts.isEmpty():
        return mentions
    joined, findings = join_findings(
        texts, _find_texts_with_known_names(name_parts, texts)
    )
    to_rescan = joined.where(findings.isNotNull()).select(
        *DOC_KEY_COLUMNS, "text", findings["known"].alias("known")
    )
    return store(mentions.union(_extract_mentions(to_rescan)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct `kind` and `value` a unique `surrogate` that is not another real entity.

    Each entity claims its first unused candidate. If several claim the same one, the smallest value
    wins. An optional `gender` column specifies the gender of given names. The result contains the
    original values, so treat it as equally sensitive.
    """
    gender = col("gender") if "gender" in entities.columns else lit(None).cast("string")
    pending = entities.select(
        *_ENTITY_KEY_COLUMNS, gender.alias("gender"), lit(0).alias("attempt")
    )
    reserved = entities.select("kind", col("value").alias("surrogate"))
    assigned = None
    # Listed given names are permuted among themselves. They take priority and never collide.
    is_listed = (col("kind") == "given_name") & col("value").isin(_ALL_GIVEN_NAMES)
    available_candidate = when(
        col("taken").isNull() | is_listed, struct("attempt", "surrogate")
    )
    claim_window = Window.partitionBy("kind", coalesce("claim.surrogate", "value"))
    is_first = (
        row_number().over(
            claim_window.orderBy(col("claim").isNull(), ~is_listed, "value")
        )
        == 1
    )
    for round_index in count():
        candidates = _generate_candidates(
            pending, key, min(4**round_index, _MAX_ATTEMPTS)
        )
        claims = store(
            candidates.join(
                reserved.withColumn("taken", lit(True)), ["kind", "surrogate"], "left"
            )
            .groupBy(*_ENTITY_KEY_COLUMNS, "gender")
            .agg(
                F.min(available_candidate).alias("claim"),
                F.max("attempt").alias("last"),
            )
            .withColumn("has_won", col("claim").isNotNull() & is_first)
        )
        accepted = claims.where("has_won").select(
            *_ENTITY_KEY_COLUMNS, "claim.surrogate"
        )
        assigned = accepted if assigned is None else assigned.union(accepted)
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        next_attempt = (coalesce("claim.attempt", "last") + 1).alias("attempt")
        pending = claims.where("not has_won").select(
            *_ENTITY_KEY_COLUMNS, "gender", next_attempt
        )
        if pending.isEmpty():
            return assigned


def _extract_mentions(texts: DataFrame) -> DataFrame:
    def detect(
        doc_id: int, digest: int, text: str, known: list[dict] = ()
    ) -> Iterator[tuple]:
        char_offset = end = 0
        for kind, value, slots, *name_fields in find_mentions(
            text, [NamePart(**part) for part in known]
        ):
            surface = text[slots[0] : slots[-1] + 1]
            start = end + len(text[char_offset : slots[0]].encode())
            char_offset = slots[-1] + 1
            end = start + len(surface.encode())
            relative_slots = [slot - slots[0] for slot in slots]
            yield doc_id, digest, kind, value, *name_fields, surface, start, end, relative_slots

    schema = """doc_id long, digest long, kind string, value string, gender string, lemma string,
        surface string, start int, end int, slots array<int>"""
    return flat_map_rows(
        texts.withColumn("text", make_valid_utf8("text")), detect, schema
    )


def _find_texts_with_known_names(name_parts: DataFrame, texts: DataFrame) -> DataFrame:
    """Find the texts containing capitalised words that are `known` name parts.

    A word that is lowercase in more texts, such as `brown`, is not treated as a standalone name.
    """
    words = explode(array_distinct(regexp_extract_all("text", lit(_WORD_PATTERN), 0)))
    lowercased = lower("word")
    lemmas = array_distinct(
        array(
            lowercased, regexp_replace(lowercased, f"(?U){SURNAME_SUFFIX_PATTERN}", "~")
        )
    )
    occurrences = texts.select(*DOC_KEY_COLUMNS, words.alias("word")).select(
        *DOC_KEY_COLUMNS,
        (lowercased != col("word")).alias("is_capital"),
        explode(lemmas).alias("lemma"),
    )
    occurrences = store(
        lookup_join(
            occurrences, name_parts, ["lemma"], spread_by=DOC_KEY_COLUMNS
        ).dropna(subset="part")
    )
    capital_ratios = occurrences.groupBy("lemma").agg(
        avg(col("is_capital").cast("int")).alias("capitals")
    )
    return (
        lookup_join(
            occurrences.where("is_capital"),
            store(capital_ratios),
            ["lemma"],
            spread_by=DOC_KEY_COLUMNS,
        )
        .where(col("capitals") >= 0.5)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set("part").alias("known"))
    )


def _build_replacements(docs: DataFrame, key: str | None) -> DataFrame:
    """Return the entity `kinds` and sorted byte-range `edits` for each document with mentions."""
    mentions = detect_mentions(docs)
    entities = store(
        mentions.groupBy(*_ENTITY_KEY_COLUMNS).agg(mode("gender", True).alias("gender"))
    )
    surrogates = assign_surrogates(entities, key or _derive_corpus_key(entities))

    def build_edit(
        doc_id, digest, kind, surface, start, end, slots, surrogate, **_
    ) -> Iterator[tuple]:
        yield doc_id, digest, kind, (
            start,
            end,
            _format_surrogate(surrogate, surface, slots, kind),
        )

    edit_type = "struct<start: int, end: int, text: string>"
    schema = f"doc_id long, digest long, kind string, edit {edit_type}"
    edits = flat_map_rows(
        lookup_join(
            mentions, surrogates, _ENTITY_KEY_COLUMNS, spread_by=DOC_KEY_COLUMNS
        ),
        build_edit,
        schema,
    )
    return store(
        edits.groupBy(*DOC_KEY_COLUMNS).agg(
            sort_array(collect_set("kind")).alias("kinds"),
            sort_array(collect_set("edit")).alias("edits"),
        )
    )


def _apply_replacements(found: Column) -> Column:
    """Apply the edits to the text as bytes, where substring cost depends on length, not offset."""

    def splice(text: Column, edits: Column) -> Column:
        def build_segment(edit: Column, i: Column) -> Column:
            previous_end = coalesce(get(edits, i - 1)["end"], lit(0))
            unchanged = substring(text, previous_end + 1, edit["start"] - previous_end)
            return concat(unchanged.cast("string"), edit["text"])

        suffix = substr(text, element_at(edits, -1)["end"] + 1).cast("string")
        return concat(array_join(transform(edits, build_segment), ""), suffix)

    text_bytes = make_valid_utf8("text").cast("binary")
    return bind_once(
        text_bytes,
        lambda text: bind_once(found["edits"], lambda edits: splice(text, edits)),
    )


def _generate_candidates(
    entities: DataFrame, key: str, num_candidates: int
) -> DataFrame:
    def generate(
        kind: str, value: str, gender: str | None, attempt: int
    ) -> Iterator[tuple]:
        for attempt_index in range(attempt, attempt + num_candidates):
            yield kind, value, gender, attempt_index, generate_surrogate(
                key, kind, value, attempt_index, gender
            )

    schema = "kind string, value string, gender string, attempt long, surrogate string"
    return flat_map_rows(entities, generate, schema)


def _derive_corpus_key(entities: DataFrame) -> str:
    """Derive a 240-bit key that can only be reproduced by knowing every entity."""
    digest = sha2(concat_ws(" ", *_ENTITY_KEY_COLUMNS), 256)
    digest_parts = (
        conv(substring(digest, pos, 15), 16, 10).cast("long") for pos in (1, 16, 31, 46)
    )
    return " ".join(map(str, entities.agg(*map(bit_xor, digest_parts)).first()))


def _format_surrogate(surrogate: str, surface: str, slots: list[int], kind: str) -> str:
    """Format a surrogate to match a mention. Any extra characters go into the first slot."""
    if kind == "given_name":
        return surrogate.upper() if surface.isupper() else surrogate.capitalize()
    num_extra = len(surrogate) - len(slots)
    chars = list(surface)
    for slot, replacement in zip(
        slots, [surrogate[: num_extra + 1], *surrogate[num_extra + 1 :]], strict=True
    ):
        is_upper = kind != "secret" and surface[slot].isupper()
        chars[slot] = (
            (replacement.upper() if surface.isupper() else replacement.capitalize())
            if is_upper
            else replacement
        )
    return "".join(chars)
