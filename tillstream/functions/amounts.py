"""SQL expressions for monetary amounts and ratios. Decimals keep sums independent of row order."""

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"

_SIGNED_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def parse_amount(text: str) -> str:
    """Parse ``text`` as a decimal rounded half-up, or null if it is invalid or overflows.

    A sign, an exponent and surrounding spaces are allowed. The magnitude of a number with an
    exponent is checked first, because expanding a value such as 1e2147483647 would fail the task.
    """
    decimal_value = f"try_cast({text} AS {AMOUNT_TYPE})"
    magnitude = f"abs(try_cast({text} AS double))"
    return rf"""CASE
        WHEN {text} RLIKE r'{_SIGNED_DECIMAL_PATTERN} *\z' THEN {decimal_value}
        WHEN {text} RLIKE r'{_SIGNED_DECIMAL_PATTERN}[eE][+-]?[0-9]+ *\z' THEN
            CASE WHEN {magnitude} < 1e-5 THEN 0 WHEN {magnitude} < 1e15 THEN {decimal_value} END
    END"""


def as_total(amount: str) -> str:
    """Cast ``amount`` to ``TOTAL_TYPE``, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS {TOTAL_TYPE})"


def format_decimal(amount: str) -> str:
    """Format a decimal of nonzero scale without trailing zeros, so counts appear as integers."""
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM string({amount})))"


def total(amount: str, where: str | None = None) -> str:
    """Build an aggregate for the exact sum of ``amount`` over rows matching ``where``, or 0 if none match."""
    return as_total(
        f"sum({amount})" if where is None else f"sum(if({where}, {amount}, NULL))"
    )


def mean(amount: str) -> str:
    """Build an aggregate that divides the exact sum of ``amount`` by the row count, as a double."""
    return f"double(sum({amount})) / count(*)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return the ratio of two counts rounded half-up to one decimal place, or 0 if ``denominator`` is 0.

    Integer arithmetic avoids floating-point error when rounding ties such as 7/20.
    """
    return f"coalesce((20 * ({numerator}) + ({denominator})) div nullif(2 * ({denominator}), 0), 0) / 10"


def rounded_percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, rounded half-up to one decimal place."""
    return rounded_ratio(f"100 * ({numerator})", denominator)
