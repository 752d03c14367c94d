"""The types of CSV cells: telling them from text, and converting between text and value."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, when

from leadmill.functions.dates import parse_iso_date
from leadmill.functions.literals import choose
from leadmill.functions.numbers import number_text

# The column types of the warehouse, from the weakest to the strongest, and how each is stored.
STORED_AS = {
    "Int64": "bigint",
    "Float64": "double",
    "String": "string",
    "Boolean": "boolean",
    "Date": "date",
}
# One bit for each type, so that a bitwise OR over a column gives the set of its cells' classes.
TYPE_BIT = {name: 1 << place for place, name in enumerate(STORED_AS)}

# A column whose name holds this word is a date column, whatever its cells say.
DATE_COLUMN = "(?i)_DATA_"

_FLOAT = (
    r"(?i)\A *[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity) *\z"
)
_BOOLEAN = r"(?i)\A(true|false)\z"


def cell_class(cell: Column) -> Column:
    """The bit of the first type that a cell's text looks like; 0 for an empty cell."""
    return (
        when(cell == "", 0)
        .when(cell.rlike(r"\A[0-9]+\z"), TYPE_BIT["Int64"])
        .when(cell.rlike(_FLOAT), TYPE_BIT["Float64"])
        .when(cell.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"), TYPE_BIT["Date"])
        .when(cell.rlike(_BOOLEAN), TYPE_BIT["Boolean"])
        .otherwise(TYPE_BIT["String"])
    )


def strongest_type(classes: Column) -> Column:
    """The strongest type among the given class bits; String if there are none."""
    candidates = [
        when(classes >= bit, name) for name, bit in reversed(TYPE_BIT.items())
    ]
    return coalesce(*candidates, lit("String"))


def lossless_type(classes: Column) -> Column:
    """The narrowest type that holds cells of all the given classes."""
    fitting = {bit: name for name, bit in TYPE_BIT.items()}
    fitting[TYPE_BIT["Int64"] | TYPE_BIT["Float64"]] = "Float64"
    return coalesce(choose(classes, fitting), lit("String"))


def common_type(types: Iterable[str]) -> str:
    """The type of a column that unites columns of the given types."""
    distinct = set(types)
    if len(distinct) == 1:
        return distinct.pop()
    return "Float64" if distinct == {"Int64", "Float64"} else "String"


def parse_cell(cell: Column, column_type: str) -> Column:
    """Text as a value of a column type; null where it does not fit."""
    match column_type:
        case "Int64":
            return cell.try_cast("bigint")
        case "Float64":
            unsigned_nan = regexp_replace(cell, "(?i)[+-]nan", "nan")
            return when(cell.rlike(_FLOAT), unsigned_nan.try_cast("double"))
        case "Boolean":
            return when(cell.rlike(_BOOLEAN), cell.try_cast("boolean"))
        case "Date":
            return parse_iso_date(cell)
        case _:
            return cell


def cell_text(value: Column, stored_as: str) -> Column:
    """A stored value as the text of its CSV cell."""
    match stored_as:
        case "double":
            return number_text(value)
        case "boolean":
            return when(value, "True").when(~value, "False")
        case _:
            return value.cast("string")


def convert(value: Column, from_type: str, to_type: str) -> Column:
    """A value of one column type as another; null where it does not convert."""
    if from_type == to_type:
        return value
    return parse_cell(cell_text(value, STORED_AS[from_type]), to_type)
