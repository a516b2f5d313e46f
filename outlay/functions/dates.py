"""Date expressions as Spark SQL strings. All are independent of the session time zone."""

ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: str) -> str:
    """Parse `text` as a strict yyyy-MM-dd date, returning null if it is malformed or invalid."""
    return f"CASE WHEN {text} RLIKE r'{ISO_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"


def format_month(date: str) -> str:
    """Format `date` as a month, e.g. 2024-05. Supports months past the 9999-12-31 sentinel.

    Concatenating the date parts is cheaper than running a date formatter on every row.
    """
    year = f"IF(year({date}) < 1000, lpad(year({date}), 4, '0'), string(year({date})))"
    return f"concat({year}, IF(month({date}) < 10, '-0', '-'), month({date}))"


def format_quarter(date: str) -> str:
    """Format `date` as a quarter, e.g. 2024Q2."""
    return f"concat(year({date}), 'Q', quarter({date}))"


def date_key(date: str) -> str:
    """Convert `date` to an integer key in yyyyMMdd format."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"
