"""DuckDB spellings of the text-reading rules, for the checking SQL that sits
beside each job.  They state in plain SQL what the Spark expressions in
`orderlake.functions.text` compute, over tables registered under their names.
"""

from __future__ import annotations

from orderlake.schema import RAW_ORDER_COLUMNS


def num(col: str) -> str:
    """Plain decimal text as an exact number, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({col}), '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(trim({col}) AS DECIMAL(38,10)) END)"
    )


def money(col: str) -> str:
    """Plain decimal text rounded half up to cents."""
    return f"CAST(round({num(col)}, 2) AS DECIMAL(18,2))"


def whole(col: str) -> str:
    """Whole-number text as BIGINT, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({col}), '-?[0-9]+') "
        f"THEN TRY_CAST(trim({col}) AS BIGINT) END)"
    )


def day(col: str) -> str:
    """The text before the first space read as month/day/4-digit year."""
    head = f"split_part({col}, ' ', 1)"
    return (
        f"(CASE WHEN regexp_full_match({head}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({head}, '%m/%d/%Y') AS DATE) END)"
    )


def moment(col: str) -> str:
    """'M/d/yyyy h:mm:ss AM|PM' text as a timestamp, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({col}), "
        f"'[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}} (AM|PM)') "
        f"THEN try_strptime(trim({col}), '%m/%d/%Y %I:%M:%S %p') END)"
    )


def currency(col: str) -> str:
    """Brazilian currency text or plain decimal text, rounded half up to cents."""
    t = f"trim({col})"
    pattern = "(-?)R\\$ *([0-9]{1,3}(\\.[0-9]{3})+|[0-9]+)(,[0-9]+)?"
    as_text = (
        f"regexp_extract({t}, '{pattern}', 1) || replace(regexp_extract({t}, '{pattern}', 2), '.', '') "
        f"|| replace(regexp_extract({t}, '{pattern}', 4), ',', '.')"
    )
    return (
        f"CAST(round(CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({as_text} AS DECIMAL(38,10)) "
        f"WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(38,10)) END, 2) "
        "AS DECIMAL(18,2))"
    )


def canceled_first(alias: str = "o") -> str:
    """Window ordering that picks one row per order id: a cancellation first,
    then the least row comparing every column as text, NULL lowest."""
    keys = ", ".join(f"{alias}.{c} ASC NULLS FIRST" for c in RAW_ORDER_COLUMNS)
    return (
        f"CASE WHEN upper(trim({alias}.order_status)) = 'CANCELED' THEN 0 ELSE 1 END, {keys}"
    )


def one_order_per_id(key: str = "o.order_id") -> str:
    """raw_orders reduced to one row per order id text (cancellation wins)."""
    return (
        "(SELECT * EXCLUDE (__rn) FROM (SELECT o.*, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY {canceled_first('o')}) AS __rn "
        "FROM raw_orders o) WHERE __rn = 1)"
    )


def one_order_per_number() -> str:
    """As `one_order_per_id`, with ids read as whole numbers; those that are none stay as one row."""
    return one_order_per_id(whole("o.order_id"))
