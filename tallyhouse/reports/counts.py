"""Physical count reports. All take the typed rows returned by ``parse_valid_counts``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import (
    accuracy,
    is_off,
    sum_shortage,
    sum_surplus,
    sum_or_zero,
)
from tallyhouse.functions.text import slug, trim_whitespace
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.schemas import COUNT_ORDER, ROW_ID, SLOT_KEY

# In order: no difference, difference accepted, difference discarded.
COUNT_STATUSES = ("correto", "considerado", "desconsiderado")
OVERDUE_DAYS = 90

# Addresses are formatted as "aisle-bay-level" and counters as "NAME (code)".
_ADDRESS_PATTERN = r"\A([^-]+)-[^-]+-[^-]+\z"
_COUNTER_PATTERN = r"(?s)\A(.*)\((\d+)\)\z"


def aisle() -> Column:
    """Extract the uppercase aisle from the address, or null if it isn't aisle-bay-level."""
    is_valid_address = F.rlike("endereco", F.lit(_ADDRESS_PATTERN))
    return F.when(is_valid_address, F.upper(F.substring_index("endereco", "-", 1)))


def _normalized_status() -> Column:
    return F.coalesce(F.lower(trim_whitespace("situacao")), F.lit(""))


def _is_discarded() -> Column:
    return _normalized_status() == "desconsiderado"


def filter_located_counts(counts: DataFrame) -> DataFrame:
    """Keep counts with a non-null warehouse, address and item."""
    return counts.dropna(subset=["almox", "endereco", "item_id"])


def deduplicate_slot_counts(counts: DataFrame) -> DataFrame:
    """Keep the last delivered row with a non-null difference for each slot and timestamp."""
    return latest_per_key(
        filter_located_counts(counts).filter("qtd_dif IS NOT NULL"),
        [*SLOT_KEY, "data_contagem"],
        ROW_ID,
        only=[*SLOT_KEY, "data_contagem", *ROW_ID, "qtd_dif"],
    )


def latest_daily_counts(counts: DataFrame) -> DataFrame:
    """Return the latest count per slot and day, with the group's row count as ``versions``."""
    return latest_per_key(
        counts, ["count_day", *SLOT_KEY], COUNT_ORDER, F.count("*").alias("versions")
    )


def daily_accuracy(counts: DataFrame) -> DataFrame:
    """Compute accuracy per warehouse and count date. Supports streaming input."""
    return counts.groupBy("almox", "count_day").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_off()).alias("off_rows"),
        F.avg(accuracy()).alias("mean_accuracy"),
        sum_or_zero(F.abs("qtd_dif")).alias("dif_abs"),
    )


def status_by_warehouse(counts: DataFrame) -> DataFrame:
    """Count rows by status and sum accepted surpluses and shortages per warehouse and month."""
    status = F.col("status")
    accepted_diff = F.when(status != "desconsiderado", F.col("qtd_dif"))
    return (
        counts.withColumn("status", _normalized_status())
        .groupBy("almox", month_start("count_day").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(status == name).alias(name) for name in COUNT_STATUSES),
            F.count_if(~status.isin(*COUNT_STATUSES)).alias("other_status"),
            sum_surplus(accepted_diff).alias("surplus_qty"),
            sum_shortage(accepted_diff).alias("shortage_qty"),
        )
    )


def counter_scores(counts: DataFrame) -> DataFrame:
    """Compute workload and discrepancy rate per counter code, labeled with the latest name."""
    daily_stats = (
        counts.withColumn("is_discarded", _is_discarded())
        .groupBy(trim_whitespace("colaborador").alias("counter"), "count_day")
        .agg(
            F.max(F.struct(*COUNT_ORDER)).alias("last_count"),
            F.count("*").alias("row_count"),
            F.count_if("is_discarded").alias("discarded_rows"),
            F.count_if(is_off()).alias("off_rows"),
            F.count("qtd_dif").alias("known_rows"),
        )
    )
    name = F.nullif(
        trim_whitespace(F.regexp_extract("counter", _COUNTER_PATTERN, 1)), F.lit("")
    )
    code = F.nullif(F.regexp_extract("counter", _COUNTER_PATTERN, 2), F.lit(""))
    return (
        daily_stats.withColumns({"counter_code": code, "name": name})
        .groupBy("counter_code")
        .agg(
            F.max_by("name", "last_count").alias("counter_name"),
            F.sum("row_count").alias("row_count"),
            F.size(F.collect_set("count_day")).cast("bigint").alias("active_days"),
            F.sum("discarded_rows").alias("discarded_rows"),
            F.try_divide(F.sum("off_rows"), F.sum("known_rows")).alias("off_rate"),
        )
    )


def accuracy_by_aisle(counts: DataFrame) -> DataFrame:
    """Compute accuracy per warehouse and aisle, and count stock found where the WMS had none."""
    return counts.groupBy("almox", aisle().alias("aisle")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("endereco").alias("address_count"),
        F.count_if(is_off()).alias("off_rows"),
        F.expr("count_if(qtd_wms = 0 AND qtd_fisico > 0) AS found_in_empty"),
        F.avg(accuracy()).alias("mean_accuracy"),
    )


def stock_positions(counts: DataFrame) -> DataFrame:
    """Sum stock per warehouse and item, using each slot's latest non-discarded count."""
    usable_counts = counts.dropna(subset=["almox", "item_id", "qtd_fisico"]).filter(
        ~_is_discarded()
    )
    return (
        latest_per_key(
            usable_counts,
            SLOT_KEY,
            COUNT_ORDER,
            only=[*SLOT_KEY, "qtd_fisico", "data_contagem"],
        )
        .groupBy("almox", "item_id")
        .agg(
            F.count("*").alias("slot_count"),
            F.expr("count_if(qtd_fisico > 0) AS stocked_slots"),
            F.round(F.sum("qtd_fisico"), 3).alias("qtd_fisico"),
            F.min("data_contagem").alias("oldest_count"),
            F.max("data_contagem").alias("newest_count"),
        )
    )


def find_overdue_slots(
    counts: DataFrame, max_age_days: int = OVERDUE_DAYS
) -> DataFrame:
    """Find slots last counted more than ``max_age_days`` before the latest count overall."""
    previous_day = F.lag("count_day").over(
        Window.partitionBy(*SLOT_KEY).orderBy("count_day")
    )
    slot_stats = checkpoint(
        filter_located_counts(counts)
        .select(*SLOT_KEY, "count_day")
        .distinct()
        .withColumn("gap", F.datediff("count_day", previous_day))
        .groupBy(*SLOT_KEY)
        .agg(
            F.max("count_day").alias("last_day"),
            F.count("*").alias("counted_days"),
            F.max("gap").alias("longest_gap"),
        )
    )
    days_since = F.datediff(slot_stats.agg(F.max("last_day")).scalar(), "last_day")
    return slot_stats.select(
        *SLOT_KEY,
        "last_day",
        days_since.alias("days_since"),
        "counted_days",
        "longest_gap",
    ).filter(F.col("days_since") > max_age_days)


def classify_recounts(counts: DataFrame) -> DataFrame:
    """Classify each slot's same-day recounts by comparing the first and last differences."""
    return (
        deduplicate_slot_counts(counts)
        .groupBy(*SLOT_KEY, F.to_date("data_contagem").alias("count_day"))
        .agg(
            F.count("*").alias("attempts"),
            F.min_by("qtd_dif", "data_contagem").alias("first_dif"),
            F.max_by("qtd_dif", "data_contagem").alias("last_dif"),
            F.expr(
                "bigint(max(data_contagem) - min(data_contagem)) AS seconds_between"
            ),
        )
        .filter("attempts > 1")
        .selectExpr(
            "*",
            """CASE
                WHEN first_dif = 0 AND last_dif = 0 THEN 'clean'
                WHEN last_dif = 0 THEN 'cleared'
                WHEN first_dif = 0 THEN 'appeared'
                WHEN first_dif = last_dif THEN 'confirmed'
                ELSE 'changed'
            END AS outcome""",
        )
    )


def build_item_catalog(counts: DataFrame) -> DataFrame:
    """Return one row per item code with its most frequent description."""
    # Grouping sets count each item's rows by description and by warehouse in a single scan.
    item_stats = (
        counts.filter("item_id IS NOT NULL")
        .withColumn("descricao", trim_whitespace("descricao"))
        .groupingSets(
            [["item_id", "descricao"], ["item_id", "almox"]],
            "item_id",
            "descricao",
            "almox",
        )
        .agg(
            (F.grouping("almox") == 0).alias("by_warehouse"),
            F.count("*").alias("n"),
            F.min("data_contagem").alias("first_count"),
            F.max("data_contagem").alias("last_count"),
        )
    )
    return (
        item_stats.withColumn("wording", slug("descricao"))
        .groupBy("item_id")
        .agg(
            F.expr(
                "min_by(descricao, struct(descricao IS NULL, -n, descricao)) AS descricao"
            ),
            F.count("descricao").alias("spellings"),
            F.count_distinct("wording").alias("wordings"),
            F.count("almox").alias("warehouse_count"),
            F.expr("sum(if(by_warehouse, n, 0)) AS row_count"),
            F.min("first_count").alias("first_count"),
            F.max("last_count").alias("last_count"),
        )
    )
