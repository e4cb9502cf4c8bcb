"""Infer data quality rules from earlier full snapshots and validate them against the latest one.

Records are aggregated to counts per value: ``train`` for the earlier snapshots and ``trial`` for the latest. Candidate
rules are fitted to the training counts, evaluated on both splits, and kept if their training confidence is high enough.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    format_string,
    lit,
    md5,
    posexplode,
    sort_array,
    transform,
    xxhash64,
)

from roadsieve.functions.formats import (
    fixed_pattern,
    extract_format,
    collapse_format_repeats,
    list_pattern,
)
from roadsieve.functions.numbers import integer
from roadsieve.functions.quoting import literal
from roadsieve.functions.text import UNKNOWN, tidy
from roadsieve.operators.conform import (
    INFERABLE_TYPES,
    conform,
    labels,
    infer_value_type,
    with_computed_columns,
)
from roadsieve.operators.grouping import melt, quantile, ranked_histogram
from roadsieve.operators.spelling import stand_in
from roadsieve.session import (
    Materializer,
    materialize,
    overridden,
    materialize_locally,
    shared_folder,
    temporary_tables,
)
from roadsieve.sources import filesystem
from roadsieve.sources.archive import FULL, VEHICLE_FIELDS, Archive

# Minimum share of training values that must satisfy a single-column rule and a functional dependency, respectively.
_MIN_CONFIDENCE = 0.95
_MIN_DEPENDENCY_CONFIDENCE = 0.85
# Minimum share for a value or format to be listed in a rule. This caps a rule at 500 values or 100 formats.
_MIN_VALUE_SHARE = 0.002
_MIN_FORMAT_SHARE = 0.01
# Minimum share of distinct records whose dependent value is predictable from the other records alone. This excludes
# IDs, which trivially determine every column of their own record but do not generalize to other records.
_MIN_LEAVE_ONE_OUT_CONFIDENCE = 0.5
# A column can be a dependent only if no single value exceeds this share of its non-null values.
_MAX_VALUE_SHARE = 0.7
# Number of hash bits used to prune candidate dependencies. This affects only run time, not results.
_HASH_BITS = 3

_DATA_SPLITS = ("train", "trial")

# Wide aggregations generate methods too large for the JVM to JIT-compile. This limit makes Spark use smaller ones.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Rules on a column's non-null values: rule kind -> (SQL predicate on a value, SQL for the rule's arguments).
_VALUE_RULES = {
    "allowed_values": ("array_contains(allowed, value)", "allowed AS values"),
    "matches": (r"value RLIKE concat('\\A(?:', pattern, ')\\z')", "pattern"),
    "readable": ("reading = read_as", "read_as"),
    "in_range": (
        "number BETWEEN minimum AND maximum",
        "'integer' AS read_as, minimum, maximum",
    ),
}


def discover_rules(
    spark: SparkSession, archive_path: str, tables_path: str | None = None
) -> DataFrame:
    """Propose rules for all raw vehicle columns, with violation counts for the train and trial splits.

    The rule kinds are ``required``, ``allowed_values``, ``matches``, ``readable``, ``in_range`` and ``depends_on``.
    Each ``rule`` is a JSON entry for ``rules_from_config`` that applies to normalized text. ``holds`` is false if the
    latest snapshot's violation rate exceeds twice the training rate plus one percentage point.

    A dependency rule references a lookup table with the most frequent label for each determinant seen in training.
    These tables are written under ``tables_path`` (default: the shared folder) and must be retained while the rules
    are in use. A local session without ``spark.checkpoint.dir`` loses its shared folder when it ends.
    """
    archive = Archive(spark, archive_path)
    rows = archive.rows_of(archive.snapshots(FULL)).withColumn(
        "is_trial", archive.is_current
    )
    with temporary_tables(spark) as keep:
        # Most records repeat across snapshots, so aggregate duplicates before any per-field work.
        records = keep(_count_combinations(rows, col, _split_count_columns()))
        counts = materialize(_value_counts(records))
        # The profile has one row per column.
        profile = materialize_locally(_profile_columns(counts))
        dependencies = _discover_dependencies(
            records, profile, tables_path or shared_folder(spark), keep
        )

    proposed_rules = _fit_required_rules(profile).unionByName(
        _fit_value_rules(counts.filter("value IS NOT NULL"), profile)
    )
    proposed_rules = proposed_rules.filter(
        _meets_confidence_sql(_MIN_CONFIDENCE)
    ).unionByName(dependencies)
    return proposed_rules.selectExpr(
        "column_name",
        "rule_kind",
        "rule",
        "train_rows",
        "train_rows - train_passed AS train_violations",
        "trial_rows",
        "trial_rows - trial_passed AS trial_violations",
    ).withColumn(
        "holds",
        expr(
            "trial_violations <= trial_rows * (2 * train_violations / train_rows + 0.01)"
        ),
    )


def _split_count_columns() -> list[Column]:
    return [
        expr("count_if(NOT is_trial) AS train"),
        expr("count_if(is_trial) AS trial"),
    ]


def _sums(*columns: str) -> list[Column]:
    return [expr(f"sum({column}) AS {column}") for column in columns]


def _meets_confidence_sql(min_confidence: float) -> str:
    return f"train_rows > 0 AND train_passed >= {min_confidence} * train_rows"


def _is_dependency_sql() -> str:
    return f"{_meets_confidence_sql(_MIN_DEPENDENCY_CONFIDENCE)} AND foreseen >= {_MIN_LEAVE_ONE_OUT_CONFIDENCE} * records"


def _rule_sql(kind: str, arguments: str, qualifier: str = "NULL") -> list[str]:
    """Build the SQL expressions for the ``rule_kind`` and ``rule`` columns."""
    struct_fields = f"concat_ws('_', column_name, '{kind}', {qualifier}) AS code, '{kind}' AS check, {arguments}"
    return [f"'{kind}' AS rule_kind", f"to_json(struct({struct_fields})) AS rule"]


def _count_combinations(
    rows: DataFrame, key_fn: Callable[[str], Column], count_exprs: list[Column]
) -> DataFrame:
    """Group by ``key_fn`` applied to each vehicle field, and aggregate each group with ``count_exprs``."""
    counts = rows.groupBy(array(*map(key_fn, VEHICLE_FIELDS)).alias("fields")).agg(
        *count_exprs
    )
    return counts.selectExpr(
        *_DATA_SPLITS,
        *(f"fields[{index}] AS {name}" for index, name in enumerate(VEHICLE_FIELDS)),
    )


def _value_counts(records: DataFrame) -> DataFrame:
    """Return each column's distinct normalized values with their counts, formats and inferred types."""
    return (
        melt(records, VEHICLE_FIELDS, keep=_DATA_SPLITS)
        .groupBy("column_name", tidy("field_value").alias("value"))
        .agg(*_sums(*_DATA_SPLITS))
        .withColumn("number", integer("value"))
        .withColumn("reading", infer_value_type("value"))
        .withColumn("format", extract_format("value"))
    )


def _profile_columns(counts: DataFrame) -> DataFrame:
    type_counts_sql = ", ".join(
        f"struct(sum(if(reading = '{name}', train, 0)), '{name}' AS name)"
        for name in INFERABLE_TYPES
    )
    return counts.groupBy("column_name").agg(
        *_sums(*_DATA_SPLITS),
        *(
            expr(f"sum(nvl2(value, {split}, 0)) AS {split}_filled")
            for split in _DATA_SPLITS
        ),
        expr("max(nvl2(value, train, 0)) AS commonest"),
        expr(f"greatest({type_counts_sql}).name AS read_as"),
    )


def _fit_required_rules(profile: DataFrame) -> DataFrame:
    return profile.selectExpr(
        "column_name",
        *_rule_sql("required", "array(column_name) AS columns"),
        *(f"{split} AS {split}_rows" for split in _DATA_SPLITS),
        *(f"{split}_filled AS {split}_passed" for split in _DATA_SPLITS),
    )


def _fit_value_rules(values: DataFrame, profile: DataFrame) -> DataFrame:
    """Fit and evaluate each of ``_VALUE_RULES`` on every column. All broadcast tables have one row per column."""
    values = values.join(
        broadcast(profile.select("column_name", "train_filled", "read_as")),
        "column_name",
    )
    allowed_values = _collect_frequent_items(
        values, "value", _MIN_VALUE_SHARE, "allowed", _MIN_CONFIDENCE
    )
    rule_params = profile.select("column_name")
    for params_df in (allowed_values, _fit_patterns(values), _fit_ranges(values)):
        rule_params = rule_params.join(broadcast(params_df), "column_name", "left")
    rule_params = broadcast(materialize_locally(rule_params))

    pass_count_exprs = (
        expr(f"sum(if({predicate}, {split}, 0)) AS {split}_{kind}")
        for kind, (predicate, _) in _VALUE_RULES.items()
        for split in _DATA_SPLITS
    )
    pass_counts = (
        values.join(rule_params, "column_name")
        .groupBy("column_name", "read_as")
        .agg(*_sums(*_DATA_SPLITS), *pass_count_exprs)
    )
    rule_structs = ", ".join(
        "struct({}, {}, train_{kind} AS train_passed, trial_{kind} AS trial_passed)".format(
            *_rule_sql(kind, f"column_name AS column, true AS optional, {arguments}"),
            kind=kind,
        )
        for kind, (_, arguments) in _VALUE_RULES.items()
    )
    return pass_counts.join(rule_params, "column_name").selectExpr(
        "column_name",
        "train AS train_rows",
        "trial AS trial_rows",
        f"inline(array({rule_structs}))",
    )


def _collect_frequent_items(
    counts: DataFrame,
    item_column: str,
    min_share: float,
    name: str,
    min_coverage: float = 0,
) -> DataFrame:
    """Collect a sorted list per column of the items that repeat in training and reach ``min_share`` of its values.

    If these items cover less than ``min_coverage`` of a column, it is treated as free text and omitted.
    """
    frequent_items = counts.filter(f"train > 1 AND train >= {min_share} * train_filled")
    with_coverage = frequent_items.withColumn(
        "covered", F.sum("train").over(Window.partitionBy("column_name"))
    )
    eligible_items = with_coverage.filter(f"covered >= {min_coverage} * train_filled")
    return eligible_items.groupBy("column_name").agg(
        sort_array(collect_list(item_column)).alias(name)
    )


def _fit_patterns(values: DataFrame) -> DataFrame:
    """Build a regex ``pattern`` from each column's frequent formats. Allow variable-length lists if coverage is low."""
    keys = ("column_name", "train_filled")
    format_counts = materialize(values.groupBy(*keys, "format").agg(*_sums("train")))
    covered_columns = _collect_frequent_items(
        format_counts, "format", _MIN_FORMAT_SHARE, "formats", _MIN_CONFIDENCE
    ).select("column_name")
    list_formats = (
        format_counts.join(broadcast(covered_columns), "column_name", "left_anti")
        .withColumn("list", collapse_format_repeats(col("format")))
        .filter("list != format")
        .groupBy(*keys, "list")
        .agg(*_sums("train"))
    )
    fixed_formats = _collect_frequent_items(
        format_counts, "format", _MIN_FORMAT_SHARE, "formats"
    )
    all_formats = fixed_formats.join(
        _collect_frequent_items(list_formats, "list", _MIN_FORMAT_SHARE, "lists"),
        "column_name",
        "full",
    )
    pattern = concat_ws(
        "|", transform("formats", fixed_pattern), transform("lists", list_pattern)
    )
    return all_formats.select("column_name", pattern.alias("pattern"))


def _fit_ranges(values: DataFrame) -> DataFrame:
    """Fit a range per column that excludes at most 0.5% of the training integers in each tail.

    Integers are first binned by length and four leading digits, which bounds the histogram size for ID columns.
    """
    bins = (
        values.filter("number IS NOT NULL AND train > 0")
        .groupBy(
            "column_name",
            expr("length(string(number))"),
            expr("left(string(number), 4)"),
        )
        .agg(
            expr("struct(min(number) AS lowest, max(number) AS highest) AS span"),
            *_sums("train"),
        )
    )
    lower_bound = quantile("span", 1, 200)["lowest"]
    upper_bound = quantile("span", 199, 200)["highest"]
    histogram = ranked_histogram(bins, ["column_name"], "span", weight="train")
    return histogram.groupBy("column_name").agg(
        lower_bound.alias("minimum"), upper_bound.alias("maximum")
    )


def _count_label_combinations(records: DataFrame) -> DataFrame:
    """Count the rows for each distinct combination of labels across all columns."""
    labelled = conform(records, labels(*VEHICLE_FIELDS), keep=_DATA_SPLITS)
    return _count_combinations(labelled, stand_in, _sums(*_DATA_SPLITS))


def _find_candidate_pairs(records: DataFrame, dependents: list[str]) -> list[int]:
    """Return the IDs of column pairs whose first column may determine one of ``dependents``, with no false negatives.

    Each hash bit splits a column's labels into two buckets. A determinant's most frequent label falls in one of them,
    so the larger bucket's count is an upper bound on its frequency. These bounds need only a few counters per
    determinant, regardless of how many labels occur with it.
    """
    if not dependents:
        return []
    indices = [VEHICLE_FIELDS.index(name) for name in dependents]
    hash_bits = {
        f"half{bit}": f"getbit(hash({{}}), {bit})" for bit in range(_HASH_BITS)
    }
    flags = {"known": "1", **hash_bits}

    def bitmask_sql(flag: str) -> str:
        bits = (
            f"if({name} = '{UNKNOWN}', 0L, {flags[flag].format(name)})"
            for name in dependents
        )
        return " | ".join(
            f"shiftleft({bit}, {index})" for bit, index in zip(bits, indices)
        )

    def bounds_sql(index: int) -> str:
        upper_bounds = ", ".join(
            f"greatest({flag}_{index}, known_{index} - {flag}_{index})"
            for flag in hash_bits
        )
        return f"{index}, known_{index}, least({upper_bounds})"

    count_exprs = (
        f"sum(train * (shiftright({flag}, {index}) & 1)) AS {flag}_{index}"
        for flag in flags
        for index in indices
    )
    candidates = (
        with_computed_columns(
            records.filter("train > 0"),
            {flag: expr(bitmask_sql(flag)) for flag in flags},
        )
        .select(
            "train", *flags, posexplode(array(*VEHICLE_FIELDS)).alias("one", "given")
        )
        .filter(f"given != '{UNKNOWN}'")
        .groupBy("one", "given")
        .agg(count("*").alias("n"), *map(expr, count_exprs))
        .selectExpr(
            "one",
            "n",
            f"stack({len(indices)}, {', '.join(map(bounds_sql, indices))}) AS (other, known, most)",
        )
        .groupBy(expr(f"one * {len(VEHICLE_FIELDS)} + other AS pair"))
        .agg(
            expr("sum(known) AS train_rows"),
            expr("sum(most) AS train_passed"),
            # Upper bound: assume every record that shares its determinant with another is predicted correctly.
            expr("sum(least(n, known)) AS records"),
            expr("sum(if(n > 1, least(n, known), 0)) AS foreseen"),
        )
        .filter(_is_dependency_sql())
    )
    with overridden(records.sparkSession, _CODEGEN_SETTINGS):
        # Safe to collect: at most one row per column pair.
        pairs = sorted(row.pair for row in candidates.select("pair").collect())
    return [
        pair
        for pair in pairs
        if pair // len(VEHICLE_FIELDS) != pair % len(VEHICLE_FIELDS)
    ]


def _label_pairs(records: DataFrame, pairs: list[int]) -> DataFrame:
    """Count co-occurrences of determinant (``given``) and dependent (``value``) labels per ordered column ``pair``."""
    num_fields = len(VEHICLE_FIELDS)
    return (
        records.select(
            *_DATA_SPLITS,
            expr("least(train, 1) AS records"),
            array(*VEHICLE_FIELDS).alias("labels"),
        )
        .withColumn("pair", explode(lit(pairs).cast("array<int>")))
        .selectExpr(
            "*",
            f"labels[pair DIV {num_fields}] AS given",
            f"labels[pair % {num_fields}] AS value",
        )
        .filter(f"given != '{UNKNOWN}' AND value != '{UNKNOWN}'")
        .groupBy("pair", "given", "value")
        .agg(*_sums(*_DATA_SPLITS, "records"))
    )


def _most_frequent_labels(records: DataFrame, pairs: list[int]) -> DataFrame:
    """Return the most frequent training value (``usual``) and its counts per column ``pair`` and ``given`` label."""
    return (
        _label_pairs(records, pairs)
        .groupBy("pair", "given")
        .agg(
            *(expr(f"sum({split}) AS {split}_rows") for split in _DATA_SPLITS),
            *_sums("records"),
            # Break training ties by the label that sorts last, so trial data cannot leak into the rule.
            expr("max(struct(train, value, trial)) AS best"),
            # Leave-one-out count: records whose label is still the majority when that record is excluded.
            expr(
                "if(2 * max(records) - 1 > sum(records), max(records), 0) AS foreseen"
            ),
        )
        .filter("train_rows > 0")
        .selectExpr(
            "*",
            "best.value AS usual",
            *(f"best.{split} AS {split}_passed" for split in _DATA_SPLITS),
        )
        .drop("best")
    )


def _discover_dependencies(
    records: DataFrame, profile: DataFrame, tables_path: str, keep: Materializer
) -> DataFrame:
    """Find approximate functional dependencies between column pairs, such as model determining make.

    A record passes if it has the most frequent training label for its determinant. Records with a missing label or
    a determinant not seen in training are not counted.
    """
    field_names_sql = f"array({', '.join(map(literal, VEHICLE_FIELDS))})"
    has_no_dominant_value = f"commonest <= {_MAX_VALUE_SHARE} * train_filled"
    dependents = sorted(
        row.column_name for row in profile.filter(has_no_dominant_value).collect()
    )
    label_counts = keep(_count_label_combinations(records))
    top_labels = keep(
        _most_frequent_labels(
            label_counts, _find_candidate_pairs(label_counts, dependents)
        )
    )
    # At most one row per column pair.
    dependencies = materialize_locally(
        top_labels.groupBy("pair")
        .agg(
            *_sums(
                "train_rows",
                "trial_rows",
                "train_passed",
                "trial_passed",
                "records",
                "foreseen",
            )
        )
        .filter(_is_dependency_sql())
        .withColumn(
            "determinant", expr(f"{field_names_sql}[pair DIV {len(VEHICLE_FIELDS)}]")
        )
        .withColumn(
            "column_name", expr(f"{field_names_sql}[pair % {len(VEHICLE_FIELDS)}]")
        )
    )
    lookup_df = top_labels.join(broadcast(dependencies), "pair").select(
        "determinant", "column_name", "given", "usual"
    )
    folder = _write_content_addressed(lookup_df, tables_path)
    lookup_path = format_string(
        "%s/determinant=%s/column_name=%s", lit(folder), "determinant", "column_name"
    )
    return (
        dependencies.withColumn("usual", lookup_path)
        .selectExpr(
            "*",
            *_rule_sql(
                "depends_on", "column_name AS column, determinant, usual", "determinant"
            ),
        )
        .drop("pair", "determinant", "records", "foreseen", "usual")
    )


def _write_content_addressed(lookup_df: DataFrame, tables_path: str) -> str:
    """Write one lookup table per dependency to a folder named by their content hash, and return its path.

    The same training data thus yields the same rules, and different data never modifies the tables of rules in use.
    """
    spark = lookup_df.sparkSession
    hash_sum = F.sum(xxhash64(*lookup_df.columns).cast("decimal(38, 0)"))
    digest = lookup_df.agg(md5(concat_ws(":", count("*"), hash_sum))).first()[0]
    folder = filesystem.qualify_path(spark, f"{tables_path}/usual-labels-{digest}")
    if not filesystem.exists(spark, f"{folder}/_SUCCESS"):
        # Appending after an interrupted write may leave duplicate rows, which lookups ignore.
        lookup_df.write.parquet(folder, "append", ["determinant", "column_name"])
    return folder
