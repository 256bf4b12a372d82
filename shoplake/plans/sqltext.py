"""Shared fragments of the DuckDB check SQL that tests compare queries with.

The check SQL is written independently of the Spark plans: whole-visitor
lag windows instead of bucketed sessionization, DuckDB's ASOF JOIN instead
of bucketed carry-in, recursive CTEs instead of iterative joins, and plain
string functions instead of Spark expressions, so the two sides check each
other.
"""

# UTC date of the instant ts / 1000 seconds (non-negative epoch milliseconds).
DATE_OF_MS = "CAST(make_timestamp(({ts} // 1000) * 1000000) AS DATE)"

# UTC instant ts / 1000 seconds, milliseconds dropped.
INSTANT_OF_MS = "make_timestamp(({ts} // 1000) * 1000000)"

# Lenient integer reading of text: [sign]digits[.digits] gives the integer part,
# [sign].digits gives 0, anything else or out of range gives NULL.
LENIENT_INT = (
    "CASE WHEN regexp_matches({v}, '^\\s*[+-]?\\.\\d*\\s*$') THEN 0 "
    "ELSE TRY_CAST(regexp_extract({v}, '^\\s*([+-]?\\d+)(\\.\\d*)?\\s*$', 1) AS INTEGER) END"
)


def date_of_ms(ts: str) -> str:
    return DATE_OF_MS.format(ts=ts)


def instant_of_ms(ts: str) -> str:
    return INSTANT_OF_MS.format(ts=ts)


def lenient(v: str) -> str:
    return LENIENT_INT.format(v=v)


# Lake-shaped property rows: itemid, property, value, date.
PROPS_CTE = f"props AS (SELECT itemid, property, value, {date_of_ms('timestamp')} AS date FROM item_properties)"

# Rows of one property ranked by date within their item, newest first, ties equal.
_RANKED = (
    "(SELECT itemid, value, rank() OVER (PARTITION BY itemid ORDER BY date DESC) AS newest FROM props "
    "WHERE property = '{prop}' AND itemid IS NOT NULL AND date IS NOT NULL)"
)

# Newest-date rows of one property per item, value read leniently.
CURRENT_PROPERTY_CTE = "{name} AS (SELECT itemid, " + lenient("value") + " AS {alias} FROM " + _RANKED + " WHERE newest = 1)"

# One value per item: smallest lenient integer among its newest-date rows of a property.
ITEM_VALUE_CTE = (
    "{name} AS (SELECT itemid, min(" + lenient("value") + ") AS {alias} FROM " + _RANKED + " WHERE newest = 1 GROUP BY itemid)"
)
