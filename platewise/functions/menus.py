"""Column expressions that parse lunch status, diet codes and prices from menu text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    lit,
    regexp_extract_all,
    transform,
    translate,
    when,
)

# Placeholders the scraper stores instead of a menu: "closed" and "no lunch menu found for today".
CLOSED_MARKER = "SULJETTU"
NOT_FOUND_MARKER = "Lounaslistaa ei löytynyt tälle päivälle"

STATUSES = ("open", "closed", "not_found", "missing")

# Dietary abbreviations used on Finnish menus.
DIET_CODES = {
    "lactose_free": "L",
    "low_lactose": "VL",
    "dairy_free": "M",
    "gluten_free": "G",
    "vegan": "VEG",
}

# Opening hours can be mistaken for prices. Match them as a time range with no euro suffix, or a
# time preceded by "klo" (o'clock).
_TIME = r"(?:[01]?[0-9]|2[0-4])(?:[.:][0-5][0-9])?"
_TIME_RANGE = rf"{_TIME}\p{{Zs}}*[-–—]\p{{Zs}}*{_TIME}"
_EURO_SUFFIX = r"\p{Zs}?(?:€|(?i:e|eur|euroa)(?![\p{L}\p{N}]))"
_NUMBER_BOUNDARY = r"(?![.,]?[0-9])"
_HOURS = rf"(?:(?i:klo)\p{{Zs}}*(?:{_TIME_RANGE}|{_TIME})|{_TIME_RANGE}){_NUMBER_BOUNDARY}(?!{_EURO_SUFFIX})"

# A price without a euro suffix must have two decimals and either follow a tab or end a menu item.
# This excludes dates such as 12.10. and volumes such as 0,33l.
_DECIMAL_PRICE = r"[0-9]{1,3}[.,][0-9]{2}"
_PRICES = (
    rf"[0-9]{{1,3}}(?:[.,][0-9]{{1,2}})?(?={_EURO_SUFFIX})",
    rf"(?<=\t){_DECIMAL_PRICE}{_NUMBER_BOUNDARY}",
    rf"(?<![^\n\p{{Zs}}]){_DECIMAL_PRICE}(?=\p{{Zs}}*(?:[|\r\n]|\z))",
)
_HOURS_OR_PRICE = rf"(?<![0-9])(?<![0-9][.,])(?:{_HOURS}|({'|'.join(_PRICES)}))"


def is_listed(column: str = "menu_raw") -> Column:
    """Return whether the text is non-empty and contains neither marker (case-sensitive)."""
    text = col(column)
    return (
        (text != "") & ~text.contains(CLOSED_MARKER) & ~text.contains(NOT_FOUND_MARKER)
    )


def menu_status(column: str = "menu_raw") -> Column:
    """Classify the menu as one of ``STATUSES``. If both markers are present, it is closed."""
    text = col(column)
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(text.contains(CLOSED_MARKER), "closed")
        .when(text.contains(NOT_FOUND_MARKER), "not_found")
        .otherwise("open")
    )


def extract_diet_codes(column: str = "menu_raw") -> Column:
    """Extract the uppercase codes from all parenthesized lists, such as "(L, G)"."""
    code_lists = regexp_extract_all(column, lit(r"\(([A-Z, ]+)\)"))
    return regexp_extract_all(array_join(code_lists, ","), lit("[A-Z]+"), 0)


def extract_prices_in_cents(column: str = "menu_raw") -> Column:
    """Extract all prices as integer cents, in order of appearance."""
    amounts = array_remove(regexp_extract_all(column, lit(_HOURS_OR_PRICE)), "")

    def to_cents(amount: Column) -> Column:
        return (100 * translate(amount, ",", ".").cast("decimal(5, 2)")).cast("int")

    return transform(amounts, to_cents)
