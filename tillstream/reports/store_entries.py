"""Build key-value store entries (store_key, field, value) for the running metrics of the three feeds."""

from pyspark.sql import DataFrame

from tillstream.frames import project, summarize, union_all
from tillstream.functions.amounts import parse_amount, format_decimal, total
from tillstream.operators.ip_ranges import AddressRules, with_address_province

# Dashboards look up metrics by these keys and fields.
RECHARGE_TOTALS_KEY = "bs:facts"
RECHARGE_TOTAL_FIELDS = {
    "payment_sum": "paymentSum",
    "success_count": "orderSucCount",
    "order_count": "orderCount",
}
MESSAGES_PER_MINUTE_KEY = "bs:countPerMin"
DAILY_PAYMENTS_KEY = "work:DayPayment"
PHONE_MONTH_PREFIX = "work:"
TOTAL_REVENUE = "exam:fee"
TOTAL_REVENUE_FIELD = "allFee"
CATEGORY_REVENUE_KEY = "exam:kindFee"
PROVINCE_REVENUE_KEY = "exam:prov"
PROVINCE_NAMES_KEY = "dict:city"
METRIC_PREFIXES = (
    RECHARGE_TOTALS_KEY,
    MESSAGES_PER_MINUTE_KEY,
    PHONE_MONTH_PREFIX,
    TOTAL_REVENUE,
    CATEGORY_REVENUE_KEY,
    PROVINCE_REVENUE_KEY,
)
RECHARGE_COUNTER_KEYS = (RECHARGE_TOTALS_KEY, MESSAGES_PER_MINUTE_KEY)
REVENUE_COUNTER_KEYS = (TOTAL_REVENUE, CATEGORY_REVENUE_KEY, PROVINCE_REVENUE_KEY)
COUNTER_KEYS = (*RECHARGE_COUNTER_KEYS, DAILY_PAYMENTS_KEY, *REVENUE_COUNTER_KEYS)

IS_METRIC = f"store_key IN {RECHARGE_COUNTER_KEYS} OR store_key LIKE 'work:%' OR store_key LIKE 'exam:%'"
IS_PHONE_KEY = f"startswith(store_key, '{PHONE_MONTH_PREFIX}') AND store_key != '{DAILY_PAYMENTS_KEY}'"
PHONE_KEY_EXPR = f"concat('{PHONE_MONTH_PREFIX}', coalesce(phone, 'null'), ':', month)"


def _entry_expr(store_key: str, field: str, value: str) -> str:
    return f"struct('{store_key}' AS store_key, {field} AS field, {value} AS value)"


def build_recharge_entries(messages: DataFrame) -> DataFrame:
    """Build entries for network-wide totals (emitted even when 0) and per-minute message counts."""
    by_minute = summarize(
        messages,
        "minute",
        messages="count(*)",
        fee=total("fee"),
        success="sum(success)",
        is_order="sum(is_order)",
    )
    placeholder_row = project(messages.sparkSession.range(1), minute="string(NULL)")
    return build_recharge_entries_from_aggregates(
        union_all([by_minute, placeholder_row])
    )


def build_recharge_entries_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Build the same entries as ``build_recharge_entries`` from one or more rows pre-aggregated by minute."""
    metrics = project(
        aggregates,
        "minute",
        "messages",
        payment_sum="fee",
        success_count="success",
        order_count="is_order",
    )
    entry_exprs = [
        _entry_expr(MESSAGES_PER_MINUTE_KEY, "minute", "messages"),
        *(
            _entry_expr(RECHARGE_TOTALS_KEY, f"'{field}'", column)
            for column, field in RECHARGE_TOTAL_FIELDS.items()
        ),
    ]
    exploded = metrics.selectExpr(f"inline(array({', '.join(entry_exprs)}))")
    return summarize(
        exploded.filter("field IS NOT NULL"), "store_key", "field", value=total("value")
    )


def build_daily_payment_entries(payments: DataFrame) -> DataFrame:
    """Build one entry per day with the total amount paid."""
    return summarize(
        payments,
        f"'{DAILY_PAYMENTS_KEY}' AS store_key",
        "day AS field",
        value=total("money"),
    )


def aggregate_payments(payments: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``amount`` and ``cnt`` by ``store_key`` and ``keys``, per day and per phone-month (null ``day``).

    A null phone is keyed as 'null'. This uses a single aggregation, so it also supports streaming DataFrames.
    """
    keyed_payments = payments.selectExpr(
        *keys,
        "money",
        f"stack(2, '{DAILY_PAYMENTS_KEY}', day, {PHONE_KEY_EXPR}, NULL) AS (store_key, day)",
    )
    return summarize(
        keyed_payments, "store_key", "day", *keys, amount="sum(money)", cnt="count(*)"
    )


def build_payment_entries(aggregates: DataFrame) -> DataFrame:
    """Build entries for daily totals and each phone's monthly count and average from ``aggregate_payments`` output."""
    fields_expr = f"""if(
        day IS NULL,
        map('cnt', string(cnt), 'money', string(double(amount) / cnt)),
        map(day, {format_decimal("amount")})
    )"""
    return aggregates.selectExpr(
        "store_key", f"explode({fields_expr}) AS (field, value)"
    )


def build_revenue_entries(orders: DataFrame, rules: AddressRules) -> DataFrame:
    """Build entries for total, per-category and per-province revenue, each with its ``orders`` count."""
    return build_revenue_entries_from_aggregates(preaggregate_revenue(orders, rules))


def preaggregate_revenue(
    orders: DataFrame, rules: AddressRules, *keys: str
) -> DataFrame:
    """Aggregate ``orders`` and ``amount`` by category, province and ``keys``."""
    with_province = with_address_province(orders, rules)
    return summarize(
        with_province, "kind", "province", *keys, orders="count(*)", amount=total("fee")
    )


def build_revenue_entries_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Build the same entries as ``build_revenue_entries`` from ``preaggregate_revenue`` output."""
    entry_exprs = [
        _entry_expr(TOTAL_REVENUE, f"'{TOTAL_REVENUE_FIELD}'", "amount"),
        _entry_expr(CATEGORY_REVENUE_KEY, "kind", "amount"),
        _entry_expr(PROVINCE_REVENUE_KEY, "province", "amount"),
    ]
    exploded = aggregates.selectExpr(
        "orders", f"inline(array({', '.join(entry_exprs)}))"
    )
    return summarize(
        exploded, "store_key", "field", value=total("value"), orders="sum(orders)"
    )


def build_dictionary_entries(province_names: DataFrame) -> DataFrame:
    """Build entries that map each province code to its name."""
    return project(
        province_names, store_key=f"'{PROVINCE_NAMES_KEY}'", field="code", value="name"
    )


def with_phone_store_key(payments: DataFrame) -> DataFrame:
    """Replace ``phone`` with the store key so that ``compute_monthly_recurrence`` groups by store key."""
    return project(payments, "seq", "money", month="''", phone=PHONE_KEY_EXPR)


def build_recurrence_entries(recurrence_results: DataFrame) -> DataFrame:
    """Build 'money' and 'cnt' entries from monthly recurrence results keyed by ``with_phone_store_key``."""
    fields_expr = (
        "stack(2, 'money', string(money), 'cnt', string(cnt)) AS (field, value)"
    )
    return recurrence_results.selectExpr("phone AS store_key", fields_expr)


def parse_snapshot_amounts(snapshot: DataFrame, *store_keys: str) -> DataFrame:
    """Filter a store snapshot to ``store_keys`` and parse each value into ``amount`` (null if invalid)."""
    return project(
        snapshot.filter(snapshot.store_key.isin(*store_keys)),
        "*",
        amount=parse_amount("value"),
    )


def compute_initial_totals(snapshot: DataFrame, *store_keys: str) -> DataFrame:
    """Sum the valid snapshot values of each counter entry under ``store_keys``."""
    valid_amounts = parse_snapshot_amounts(snapshot, *store_keys).filter(
        "amount IS NOT NULL"
    )
    return summarize(valid_amounts, "store_key", "field", value=total("amount"))


def parse_initial_phone_state(snapshot: DataFrame) -> DataFrame:
    """Parse each phone key's unrounded ``money`` and ``cnt`` from a snapshot, setting ``reason`` if invalid."""
    number_expr = (
        f"IF({parse_amount('value')} IS NULL, NULL, try_cast(value AS double))"
    )
    phone_state = summarize(
        project(snapshot.filter(IS_PHONE_KEY), "*", number=number_expr),
        "store_key",
        money="sum(IF(field = 'money', number, NULL))",
        cnt="sum(IF(field = 'cnt', CAST(number AS decimal(35,20)), NULL))",
    )
    reason_expr = """CASE
        WHEN money IS NULL THEN 'no_money'
        WHEN cnt IS NULL THEN 'no_count'
        WHEN cnt <= 0 OR cnt != floor(cnt) THEN 'bad_count'
    END"""
    return project(
        phone_state, "store_key", "money", reason=reason_expr, cnt="bigint(cnt)"
    )
