"""Reproduce the legacy single-node job's count base for comparison during a migration.

The legacy job lost data in three ways that the current consolidation avoids. All are reproduced:

* It unioned sheets by raw header, so only the first spelling of a column kept its values.
* It inferred types per column in workbooks and per cell in online sheets, then again when it
  unioned the files, so codes lost their leading zeros or gained ``.0``. Text was never trimmed.
* It inferred the date format from the first value and dropped all rows in other formats.
"""

from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pandas.tseries.api import guess_datetime_format
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint, stage
from tallyhouse.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN, plain_number
from tallyhouse.functions.text import matches_pattern, trim_whitespace
from tallyhouse.operators.headers import (
    column_names,
    detect_headers,
    slug_names,
    unreserved,
)
from tallyhouse.operators.history import filter_recent_months
from tallyhouse.operators.joins import join_lookup, union_by_name
from tallyhouse.operators.listing import UPLOAD_ORDER
from tallyhouse.operators.records import count_parse_exprs, parse_once
from tallyhouse.plans.consolidation import COUNT_BASE_COLUMNS, SHEET_COLUMNS
from tallyhouse.schemas import DELIVERY_ORDER, NUMBER_COLUMNS, RETENTION_MONTHS, ROW_ID
from tallyhouse.sources.delivery import Delivery

# Headers of the warehouse system's export. Online sheets use these unless they were edited.
EXPORT_HEADINGS = {
    "almox": "Almox",
    "endereco": "Endereço",
    "item_id": "Item",
    "descricao": "Descrição",
    "qtd_wms": "Qtd. WMS",
    "qtd_fisico": "Qtd. Físico",
    "qtd_dif": "Qtd. Dif.",
    "lote": "Lote",
    "situacao": "Situação",
    "colaborador": "Colaborador",
    "data_contagem": "Data contagem",
}

# The default NA strings in pandas, which are matched without trimming.
PANDAS_MISSING_WORDS = (
    *(
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
    ),
    *("<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"),
)

# Inferred types, ordered from narrowest to widest.
_INTEGER, _FLOAT, _TEXT = range(3)
# An integer of this many digits always fits into 64 bits.
_SAFE_DIGITS = 18


def build_old_count_base(
    delivery: Delivery,
    online_headings: DataFrame | None = None,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Build the base with the legacy job's data loss and extra columns, in file upload order.

    ``online_headings`` holds the raw header of each online sheet column, per ``file_id``.
    Workbooks without a header aborted the legacy job; here they are skipped.
    """
    layouts_df = checkpoint(_layouts(delivery, online_headings))
    online_rows_df = delivery.lines.select(
        *ROW_ID, F.array(*_online_columns(delivery)).alias("cells")
    )
    grids_df = union_by_name(
        delivery.grids.selectExpr("*", "false AS online"),
        online_rows_df.selectExpr("*", "true AS online"),
    )
    columns_df = checkpoint(
        _keep_first_heading_variants(
            checkpoint(_infer_column_types(grids_df, layouts_df))
        )
    )
    names = column_names(columns_df.selectExpr("array(name) AS names"), SHEET_COLUMNS)
    formatted_df = stage(_format_rows(grids_df, columns_df, names))
    parsed_df = parse_once(
        formatted_df,
        {
            **count_parse_exprs(NUMBER_COLUMNS),
            "data_contagem": _parse_time_with_pandas(formatted_df),
            "data_contagem_raw": F.col("data_contagem"),
        },
    )
    extra_columns = map(unreserved, names[len(SHEET_COLUMNS) :])
    return filter_recent_months(parsed_df, months).select(
        *COUNT_BASE_COLUMNS, *extra_columns
    )


def _online_columns(delivery: Delivery) -> list[str]:
    return [name for name in delivery.lines.columns if name not in ROW_ID]


def _layouts(delivery: Delivery, online_headings: DataFrame | None) -> DataFrame:
    """Return each sheet's headers, suffixing duplicates as pandas does (``Lote``, ``Lote.1``)."""
    files_df = delivery.files.select(*UPLOAD_ORDER, "kind")
    workbooks_df = files_df.where("kind = 'xlsx'")
    online_sheets_df = files_df.where("kind = 'gsheet'")
    if online_headings is not None:
        online_sheets_df = join_lookup(
            online_sheets_df, online_headings, ["file_id"], "left"
        )
    default_headers = {
        name: F.lit(EXPORT_HEADINGS.get(name, name))
        for name in _online_columns(delivery)
    }
    override_columns = () if online_headings is None else online_headings.columns
    header_exprs = (
        F.coalesce(name, default) if name in override_columns else default
        for name, default in default_headers.items()
    )
    prior_count_sql = "size(filter(slice(headings, 1, i), other -> other = heading))"
    suffixed_header_sql = f"heading || if(heading = '' OR {prior_count_sql} = 0, '', '.' || {prior_count_sql})"
    return (
        union_by_name(
            join_lookup(
                detect_headers(delivery.grids, workbooks_df), workbooks_df, ["file_id"]
            ),
            online_sheets_df.select(
                *files_df.columns, F.array(*header_exprs).alias("headings")
            ),
        )
        .withColumn(
            "headings",
            F.expr(f"transform(headings, (heading, i) -> {suffixed_header_sql})"),
        )
        .withColumns(
            {"names": slug_names("headings"), "online": F.expr("kind = 'gsheet'")}
        )
    )


def _rows_below_headers(grids_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    return join_lookup(
        grids_df,
        layouts_df,
        ["file_id", "online"],
        condition="online OR row_idx > header_row",
    )


def _infer_column_types(grids_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return the header, name and inferred type of each column a file contributes to the union."""
    # Aggregate cells by position first, then join headers and names to the much smaller result.
    bounds_df = layouts_df.selectExpr(
        "file_id", "online", "header_row", "size(names) AS width"
    )
    cells_df = (
        _rows_below_headers(grids_df, bounds_df)
        .where("online OR array_max(cells) != ''")
        .selectExpr("*", "posexplode(cells) AS (col_idx, cell)")
        .where("col_idx < width")
        .withColumn("value", _nullify_missing(F.col("cell")))
    )
    value_type = (
        F.when(~_value_matches(NUMBER_PATTERN), _TEXT)
        .when(_value_matches(INTEGER_PATTERN), _INTEGER)
        .when(F.isnotnull("value"), _FLOAT)
    )
    # In the legacy job, an integer overflow left the whole column as text.
    may_overflow = (F.octet_length("value") > _SAFE_DIGITS) & matches_pattern(
        "value", INTEGER_PATTERN
    )
    column_stats_df = cells_df.groupBy("file_id", "online", "col_idx").agg(
        F.count("*").alias("n_cells"),
        F.max("row_idx").alias("last_row"),
        F.count("value").alias("filled_cells"),
        F.max(value_type).alias("form"),
        F.coalesce(
            F.max(F.when(may_overflow, F.abs(plain_number("value")))), F.lit(0)
        ).alias("largest"),
    )
    # Missing values upcast a workbook's integers to float. In online sheets they counted as text.
    last_row_sql = "max(last_row) OVER (PARTITION BY file_id, online)"
    has_no_nulls = F.expr(
        f"filled_cells = if(online, n_cells, {last_row_sql} - header_row)"
    )
    value_type = F.col("form")
    max_magnitude = F.col("largest")
    is_numeric = (value_type != _TEXT) & (has_no_nulls | ~F.col("online"))
    is_integer = (value_type == _INTEGER) & has_no_nulls & (max_magnitude < 2.0**64)
    inferred_type = F.when(is_integer, _INTEGER).when(
        is_numeric & (max_magnitude < 2.0**63), _FLOAT
    )
    return (
        join_lookup(column_stats_df, layouts_df, ["file_id", "online"])
        .select(
            *UPLOAD_ORDER,
            "online",
            "header_row",
            "col_idx",
            F.expr("names[col_idx] AS name"),
            F.expr("headings[col_idx] AS heading"),
            "filled_cells",
            inferred_type.alias("guess"),
        )
        .where("name IS NOT NULL AND (online OR filled_cells > 0)")
    )


def _value_matches(pattern: str) -> Column:
    """Match ``value`` like pandas: allow surrounding ASCII whitespace, but not no-break spaces."""
    return F.rlike("value", F.lit(rf"\A\s*{pattern}\s*\z"))


def _nullify_missing(cell: Column) -> Column:
    is_missing = F.when(F.col("online"), cell == "").otherwise(
        cell.isin(*PANDAS_MISSING_WORDS)
    )
    return F.when(~is_missing, cell)


def _keep_first_heading_variants(columns: DataFrame) -> DataFrame:
    """Keep each column's earliest uploaded header variant and apply the union's type widening.

    A column that was numeric in every file became float if any file had floats in it or lacked it.
    """
    n_files = columns.agg(F.count_distinct("file_id")).scalar()
    first_variants_df = (
        columns.groupBy("name", "heading")
        .agg(
            F.min(F.struct(*UPLOAD_ORDER, "col_idx")).alias("first_use"),
            F.expr("count(guess) = count(*) AS is_numeric"),
            F.expr(f"count_if(guess = {_INTEGER}) AS integer_files"),
        )
        .withColumn("widened", F.col("is_numeric") & (F.col("integer_files") < n_files))
        .groupBy("name")
        .agg(F.min_by(F.struct("heading", "widened"), "first_use").alias("first"))
        .select("first.*")
    )
    inferred_type = F.expr(f"if(widened, {_FLOAT}, guess)")
    return join_lookup(columns, first_variants_df, ["heading"]).withColumn(
        "guess", inferred_type
    )


def _format_rows(
    grids_df: DataFrame, columns: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return the data rows with each cell formatted according to its inferred type."""
    column_maps_df = columns.groupBy(*UPLOAD_ORDER, "online", "header_row").agg(
        F.expr(
            "map_from_entries(collect_list(struct(name, struct(col_idx, guess)))) AS kept"
        )
    )
    # Resolve column names once per file so that rows can access cells by index.
    layouts_df = column_maps_df.withColumns(
        {
            "places": F.transform(
                F.lit(list(names)), lambda name: F.col("kept")[name].col_idx
            ),
            "guesses": F.transform(
                F.lit(list(names)), lambda name: F.col("kept")[name].guess
            ),
        }
    ).drop("kept")
    cell_exprs = {
        f"cell_{i}": _nullify_missing(F.expr(f"get(cells, places[{i}])"))
        for i in range(len(names))
    }

    @F.arrow_udf("string")
    def format_with_repr(numbers: pa.Array) -> pa.Array:
        encoded = numbers.dictionary_encode()
        return pa.array(map(repr, encoded.dictionary.to_pylist()), pa.string()).take(
            encoded.indices
        )

    def format_cell(index: int, name: str) -> Column:
        value = F.col(f"cell_{index}")
        if name in NUMBER_COLUMNS:
            return value
        cell_type = F.when(matches_pattern(value, INTEGER_PATTERN), _INTEGER).otherwise(
            _FLOAT
        )
        inferred_type = F.coalesce(
            F.col("guesses")[index], F.when(F.col("online"), cell_type)
        )
        as_integer = F.when(
            inferred_type == _INTEGER, trim_whitespace(value).try_cast("decimal(38)")
        )
        as_float = F.when(inferred_type == _FLOAT, plain_number(value))
        return F.coalesce(as_integer.cast("string"), format_with_repr(as_float), value)

    return parse_once(_rows_below_headers(grids_df, layouts_df), cell_exprs).select(
        *ROW_ID,
        F.struct(*DELIVERY_ORDER).alias("_delivered"),
        *(
            format_cell(index, name).alias(unreserved(name))
            for index, name in enumerate(names)
        ),
    )


def _parse_time_with_pandas(rows: DataFrame) -> Column:
    """Parse timestamps with pandas in the first value's format, or per value if inference fails."""
    first_row = (
        rows.select("_delivered", "data_contagem")
        .dropna()
        .orderBy("_delivered")
        .first()
    )
    time_format = (
        first_row and guess_datetime_format(first_row.data_contagem, dayfirst=True)
    ) or "mixed"

    @F.pandas_udf("timestamp_ntz")
    def parse_timestamps(values: pd.Series) -> pd.Series:
        timestamps = pd.to_datetime(
            values, format=time_format, dayfirst=True, errors="coerce", utc=True
        )
        return timestamps.dt.tz_localize(None).dt.floor("us")

    return parse_timestamps("data_contagem")


def compare_bases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count matching rows and each type of mismatch between the two bases, per column."""
    joined_df = old.select(*ROW_ID, F.struct(*SHEET_COLUMNS).alias("old")).join(
        new.select(*ROW_ID, F.struct(*SHEET_COLUMNS).alias("new")), list(ROW_ID), "full"
    )
    outcome_exprs = (f"""CASE
            WHEN old IS NULL THEN 'row_lost'
            WHEN new IS NULL THEN 'row_extra'
            WHEN old.{name} <=> new.{name} THEN 'same'
            WHEN old.{name} IS NULL THEN 'value_lost'
            ELSE 'value_changed'
        END AS {name}""" for name in SHEET_COLUMNS)
    # There are few distinct outcome combinations, so aggregate before unpivoting.
    return (
        joined_df.selectExpr(*outcome_exprs)
        .groupBy(*SHEET_COLUMNS)
        .count()
        .unpivot("count", list(SHEET_COLUMNS), "column_name", "outcome")
        .groupBy("column_name", "outcome")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"))
    )
