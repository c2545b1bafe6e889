"""URL allowlists and blocklists, applied with Bloom filter cascades using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tallywright.llm.cascade import MAX_CASCADE_BYTES, build_cascade, cascade_contains
from tallywright.llm.columns import lower_ascii, text_or_empty
from tallywright.llm.shuffles import materialize
from tallywright.session import cut_lineage

VERDICTS = ("allow", "block")

# These limits bound the number of distinct rule shapes, and therefore the number of lookup keys per URL.
MAX_HOST_LABELS = 127
MAX_PATH_LENGTH = 2048

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    bits_per_key: int = 16,
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify each URL using ``rules``, a table of ``verdict`` ('allow' or 'block'), ``host`` and ``path``.

    Returns ``page_id``, ``host`` (after the first ``://``, ASCII-lowercased), ``path``, ``rule`` (the matched rule's
    host and path, e.g. ``net/``) and ``verdict`` for each row. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule wins, with ties broken by the longer host and then by 'block'. If
    no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or has no ``://`` gets an empty host and path. Rules without a host or verdict are ignored, and
    a rule without a path matches every path. Duplicate rows and null ids each get their own result, other columns are
    ignored, and empty input yields no rows.

    The first pass builds a cascade that is exact for every host suffix and path prefix in the input. The second pass,
    which must read the same URLs, classifies them map-side with no join or shuffle. If the rules do not fit in a
    cascade of ``max_cascade_bytes``, they are hash-partitioned and both passes run once per partition.
    """
    if default not in VERDICTS:
        raise ValueError(f"default is one of {VERDICTS}, not {default!r}.")
    url = text_or_empty(url_col)
    rule_keys = _build_rule_keys(rules)
    classified = pages.select(
        col(id_col).alias("page_id"),
        lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        lit(None).cast("string").alias("rule"),
        lit(default).alias("verdict"),
    )
    # Give the first cascade level half of the byte budget, which leaves plenty for the later levels.
    n_partitions = rule_keys.count() * bits_per_key // (4 * max_cascade_bytes) + 1
    for partition in range(n_partitions):
        partition_rules = rule_keys.where(
            pmod(xxhash64("key"), lit(n_partitions)) == partition
        )
        classified = _apply_better_rules(
            materialize(classified, "urls") if partition else classified,
            partition_rules,
            bits_per_key,
            max_cascade_bytes,
        )
    return classified


def _apply_better_rules(
    urls: DataFrame, rule_keys: DataFrame, bits_per_key: int, max_bytes: int
) -> DataFrame:
    """Update each URL's ``rule`` and ``verdict`` where ``rule_keys`` contains a higher-precedence match."""
    spark = urls.sparkSession
    keyed_urls = urls.withColumn(
        "shapes", rule_keys.agg(collect_set("shape")).scalar()
    ).select(
        *urls.columns,
        _lookup_keys(col("host"), col("path"), col("shapes")).alias("keys"),
    )
    rule_cascade = build_cascade(
        rule_keys,
        keyed_urls.select(explode("keys").alias("key")),
        bits_per_key,
        max_bytes,
    )
    block_cascade = build_cascade(
        rule_keys.where("verdict = 'block'"), rule_keys, bits_per_key, max_bytes
    )

    # Higher-order functions cannot contain subqueries, so pass the levels in as columns, which Catalyst inlines.
    level_cols = {
        f"level_{depth}": level.column(spark)
        for depth, level in enumerate(rule_cascade)
    }
    matching_keys = F.filter(
        "keys",
        lambda key: cascade_contains(
            rule_cascade, [col(name) for name in level_cols], key
        ),
    )
    candidates = transform(
        concat(matching_keys, array("rule")),
        lambda key: struct(
            length(key), length(substring_index(key, "/", 1)), key.alias("key")
        ),
    )
    matched = keyed_urls.withColumns(level_cols).select(
        *urls.columns, array_max(candidates)["key"].alias("best")
    )
    best_rule = col("best")
    is_blocked = cascade_contains(
        block_cascade, [level.column(spark) for level in block_cascade], best_rule
    )
    verdict = (
        when(best_rule.eqNullSafe(col("rule")), col("verdict"))
        .when(is_blocked, "block")
        .otherwise("allow")
    )
    return matched.withColumns({"rule": best_rule, "verdict": verdict}).drop("best")


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Validate the rules and return each one's ``key``, ``verdict`` and ``shape`` (host label count and path length)."""
    host = lower_ascii(text_or_empty("host"))
    path = text_or_empty("path")
    n_labels = size(split(host, r"\."))
    is_well_formed = (
        col("verdict").isin(*VERDICTS)
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
        & (n_labels <= MAX_HOST_LABELS)
        & (length(path) <= MAX_PATH_LENGTH)
    )
    rule_keys = cut_lineage(
        rules.where((host != "") & col("verdict").isNotNull()).select(
            concat(host, path).alias("key"),
            "verdict",
            struct(n_labels.alias("labels"), length(path).alias("characters")).alias(
                "shape"
            ),
            is_well_formed.alias("well_formed"),
        )
    )
    if invalid_rule := rule_keys.where(~col("well_formed")).first():
        raise ValueError(
            f"The rule to {invalid_rule.verdict} {invalid_rule.key!r} is malformed."
        )
    return rule_keys


def _lookup_keys(host: Column, path: Column, shapes: Column) -> Column:
    """Return a URL's distinct lookup keys: the host suffix and path prefix for each applicable rule shape."""

    def build_key(shape: Column) -> Column:
        suffix = call_function("substring_index", host, lit("."), -shape["labels"])
        return concat(suffix, left(path, shape["characters"]))

    return array_distinct(
        transform(
            F.filter(shapes, lambda shape: shape["characters"] <= length(path)),
            build_key,
        )
    )
