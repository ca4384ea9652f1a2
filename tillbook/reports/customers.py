"""Customer reports: distinct counts, frequent customers, name history and payer identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    upper,
)

from tillbook.extract.receipts import INVOICE
from tillbook.functions.amounts import sum_counts
from tillbook.functions.dates import truncate_to_month
from tillbook.functions.text import (
    empty_to_null,
    normalize_whitespace,
    strip,
    normalize_tax_id,
)
from tillbook.operators.components import connected_components
from tillbook.operators.groups import rollup_with_totals
from tillbook.operators.rows import compute_once
from tillbook.operators.sequences import Sequences
from tillbook.storage.scratch import materialize
from tillbook.versions import get_non_stub_invoices

WALK_IN_TAX_ID = "V-00000000"

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# With this many counters, the top-k sketch's count error is below 0.03% of the total row count.
_MAX_TRACKED_CUSTOMERS = 10_000
_SKETCH_MERGE_GROUPS = 256


def _invoiced_customers(history: DataFrame) -> DataFrame:
    invoices = history.filter(col("tipo_documento") == INVOICE)
    return compute_once(invoices, rif=normalize_tax_id("rif_cliente")).filter(
        isnotnull("rif")
    )


def estimate_distinct_customers(history: DataFrame) -> DataFrame:
    """Estimate distinct customers per branch and month, per branch, and overall.

    The totals merge the monthly HyperLogLog sketches, which avoids double counting and a second scan.
    """
    by_month = _invoiced_customers(history).groupBy(
        "etiqueta", truncate_to_month("fecha_documento").alias("month")
    )
    sketches = by_month.agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("rif", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    customer_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return rollup_with_totals(
        sketches,
        "etiqueta",
        "month",
        sum_counts("n_rows").alias("n_rows"),
        customer_count.alias("customers"),
    )


def estimate_frequent_customers(
    history: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the tax IDs estimated to appear on at least ``min_share`` of all invoices.

    Only fixed-size sketches are shuffled, and they are merged in two stages so that no single task
    receives a sketch from every map task.
    """
    merge_group = pmod(spark_partition_id(), lit(_SKETCH_MERGE_GROUPS))
    partial_sketches = (
        _invoiced_customers(history)
        .select("rif")
        .withColumn("merger", merge_group)
        .groupBy("merger")
        .agg(
            count("*").alias("n_rows"),
            expr(f"approx_top_k_accumulate(rif, {_MAX_TRACKED_CUSTOMERS})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail on it.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n_rows").alias("n_rows"),
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_CUSTOMERS})").alias("sketch"),
    )
    max_candidates = min(int(1 / min_share) + 1, _MAX_TRACKED_CUSTOMERS)
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {max_candidates})) AS (rif, estimate)"
    )
    candidates = merged_sketch.selectExpr(top_k_expr, "n_rows")
    return candidates.filter(col("estimate") >= col("n_rows") * min_share)


def build_name_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per tax ID, one row per run of consecutive invoices with the same name."""
    order_columns = [
        "fecha_documento",
        "hora_documento",
        "serial_impresora",
        "num_documento",
    ]
    normalized = compute_once(
        get_non_stub_invoices(history, "razon_social"),
        rif=normalize_tax_id("rif_cliente"),
        name=empty_to_null(upper(normalize_whitespace("razon_social"))),
    )
    invoices = normalized.dropna(subset=["rif", "name"]).select(
        "rif", "name", *order_columns
    )
    run_segments = Sequences.of(invoices, ["rif"], order_columns).runs(
        "name", F.min("fecha_documento").alias("day"), count("*").alias("invoices")
    )
    # Each segment also emits its start date as a candidate valid_to for the previous run, avoiding a self-join.
    version_rows = run_segments.selectExpr(
        "rif",
        """stack(2, int(run), name, day, NULL, invoices, int(run - 1), NULL, NULL, day, NULL)
           AS (version, name, valid_from, valid_to, invoices)""",
    )
    by_version = version_rows.filter("version > 0").groupBy("rif", "version")
    return by_version.agg(
        *(F.min(column).alias(column) for column in ("name", "valid_from", "valid_to")),
        F.sum("invoices").alias("invoices"),
    )


def cluster_payers(attempts: DataFrame) -> DataFrame:
    """Cluster tax IDs linked by shared cards or phone numbers, returning ``rif, cluster_id, cluster_size``."""
    link_keys = [
        concat(lit(f"{column}:"), empty_to_null(strip(column)))
        for column in ("pan_pci", "telefono")
    ]
    edges = attempts.select(
        strip("rif").alias("node"), explode(array(*link_keys)).alias("link")
    )
    valid_edges = edges.filter(~col("node").isin("", WALK_IN_TAX_ID)).distinct()
    return connected_components(materialize(valid_edges)).toDF(
        "rif", "cluster_id", "cluster_size"
    )
