"""Classify URLs using explicit rules and labelled pages that share their path template.

Each host's paths form a tree. Numbers, ids and rare segments become wildcards, branches whose
labels do not differ significantly from their siblings' are merged, and a template is blocked when
its smoothed bad-page rate is high. Pages are pre-aggregated by path shape, so a hot host or URL
reduces to a few rows, and the number of steps is independent of tree depth. Everything runs in
the JVM.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.web import extract_url_host, extract_url_path, extract_visible_text
from tillroll.sources.scratch import materialize

WILDCARD = "*"

_ID_PATTERN = r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})\b"
_SHAPE_KEYS = ["host", "shape_id"]


@dataclass(frozen=True)
class Rule:
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class PathTreeConfig:
    """Settings for generalising paths into templates and classifying them.

    A segment found on fewer than ``min_support`` pages for its host and depth becomes a wildcard.
    A branch is not merged if its bad-page rate is at least ``min_z`` standard errors from its
    siblings'. A template's rate is smoothed towards its host's, and the host's towards the global
    rate, with a prior weight of ``prior_pages`` labelled pages. Templates with a smoothed rate of
    at least ``reject_from`` are blocked.
    """

    min_support: int = 5
    min_z: float = 2.5
    prior_pages: float = 4.0
    reject_from: float = 0.7


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Iterable[Rule] = (),
    settings: PathTreeConfig = PathTreeConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``bad_share`` and ``verdict`` to each page.

    ``labels`` has a ``url`` and a boolean ``is_bad``. The longest matching rule takes precedence,
    with ties resolved in favour of ``block``. Rules compile to a single expression, so keep the
    list short. If no rule matches, the template determines the verdict, which defaults to ``allow``
    when there are no labels.

    A null URL, or one without ``://``, has an empty host and path. Null labels are ignored.
    Duplicate rows are all counted and returned. Input columns with the added names are overwritten.
    """
    templates = materialize(learn_templates(pages, labels, settings), "templates")
    url = F.col("url")
    df = pages.drop("rule", "template", "bad_share", "verdict")
    df = df.withColumns({"host": extract_url_host(url), "path": extract_url_path(url)})
    host, path = df["host"], df["path"]

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )
    rule_names = [F.when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    rule_verdicts = [
        F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules
    ]
    template_verdict = F.when(
        templates["bad_share"] >= settings.reject_from, "block"
    ).otherwise("allow")
    join_condition = (host == templates["host"]) & (
        F.xxhash64(_path_shape(path)) == templates["shape_id"]
    )
    return df.join(templates, join_condition, "left").select(
        df["*"],
        F.coalesce(*rule_names, F.lit(None).cast("string")).alias("rule"),
        templates["template"],
        templates["bad_share"],
        F.coalesce(*rule_verdicts, template_verdict).alias("verdict"),
    )


def label_by_content(pages: DataFrame, max_symbol_ratio: float = 0.05) -> DataFrame:
    """Generate weak labels for an unlabelled crawl, marking pages with a high symbol ratio as bad.

    A page without text gets a null label.
    """
    texts = pages.select("url", extract_visible_text(F.col("html")).alias("text"))
    text_bytes = F.octet_length("text")
    symbol_bytes = text_bytes - F.octet_length(
        F.regexp_replace("text", r"[#*$%&|<>!]+", "")
    )
    has_text = F.col("text").rlike(r"\S")
    return texts.select(
        "url",
        F.when(has_text, symbol_bytes > max_symbol_ratio * text_bytes).alias("is_bad"),
    )


def learn_templates(
    pages: DataFrame, labels: DataFrame, settings: PathTreeConfig
) -> DataFrame:
    """Return the ``template`` and its smoothed ``bad_share`` for each host and path shape."""
    shapes = materialize(_count_shapes(pages, labels), "shapes")
    segments = shapes.select(
        "*", F.posexplode(F.split("shape", "/")).alias("depth", "segment")
    )
    tree = materialize(
        _build_path_tree(segments.drop("shape"), settings.min_support), "tree"
    )
    templates = materialize(_merge_branches(tree, settings.min_z), "merged")

    def smooth_bad_rate(prior: Column) -> Column:
        prior_weight = settings.prior_pages
        return (F.col("bad") + prior_weight * prior) / (
            F.col("labelled") + prior_weight
        )

    global_rate = (
        shapes.agg(F.try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0.0
    )
    host_priors = _sum_labels(shapes, "host").select(
        "host", smooth_bad_rate(F.lit(global_rate)).alias("prior")
    )
    bad_rates = _left_join_lookup(
        _sum_labels(templates, "host", "template"), host_priors, "host"
    )
    bad_rates = bad_rates.select(
        "host", "template", smooth_bad_rate(F.col("prior")).alias("bad_share")
    )
    return _left_join_lookup(
        templates.select(*_SHAPE_KEYS, "template"), bad_rates, "host", "template"
    )


def _path_shape(path: Column) -> Column:
    """Normalise a path by masking ids and numbers and trimming leading and trailing slashes."""
    masked = F.regexp_replace(
        F.regexp_replace(path, _ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return F.btrim(masked, F.lit("/"))


def _count_shapes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    page_urls = pages.select("url", F.lit(None).cast("boolean").alias("is_bad"))
    page_urls = page_urls.withColumn("is_page", F.lit(True))
    labelled_urls = labels.select("url", "is_bad", F.lit(False).alias("is_page"))
    url = F.col("url")
    return (
        page_urls.unionByName(labelled_urls)
        .groupBy(
            extract_url_host(url).alias("host"),
            _path_shape(extract_url_path(url)).alias("shape"),
        )
        .agg(
            F.greatest(F.count_if("is_page"), F.count("is_bad")).alias("pages"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        )
        .withColumn("shape_id", F.xxhash64("shape"))
    )


def _build_path_tree(segments: DataFrame, min_support: int) -> DataFrame:
    """Replace rare path segments with wildcards and add each segment's node and parent hashes."""
    segment_keys = ["host", "depth", "segment"]
    support = segments.groupBy(*segment_keys).agg(F.sum("pages").alias("support"))
    segments = _left_join_lookup(
        segments, support.where(F.col("support") >= min_support), *segment_keys
    )
    segment = F.when(F.col("support").isNotNull(), F.col("segment")).otherwise(WILDCARD)
    segment_hash = F.xxhash64("depth", "segment")
    return (
        segments.withColumn("segment", segment)
        .withColumn(
            "node",
            F.bit_xor(segment_hash).over(
                Window.partitionBy(*_SHAPE_KEYS).orderBy("depth")
            ),
        )
        .withColumn("parent", F.col("node").bitwiseXOR(segment_hash))
        .drop("support", "pages")
    )


def _merge_branches(tree: DataFrame, min_z: float) -> DataFrame:
    """Build each shape's template by merging similar sibling branches into a wildcard.

    A branch keeps its name if it or a descendant differs significantly from its siblings.
    """
    nodes = _sum_labels(tree, "host", "parent", "node")
    parents = nodes.groupBy("host", "parent").agg(
        F.sum("labelled").alias("all_labelled"),
        F.sum("bad").alias("all_bad"),
        F.count("*").alias("branches"),
    )
    # Two-proportion z-test of a branch against its siblings, squared and cross-multiplied.
    branch_count = F.col("labelled")
    total_count = F.col("all_labelled")
    pooled_rate = F.try_divide("all_bad", total_count)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * branch_count
        * (1 - F.try_divide(branch_count, total_count))
    )
    meets_threshold = (variance > 0) & (
        F.pow(F.col("bad") - branch_count * pooled_rate, 2) >= min_z**2 * variance
    )
    branches = _left_join_lookup(nodes, parents, "host", "parent").where(
        F.col("branches") > 1
    )
    branches = branches.select(
        "host", "node", F.coalesce(meets_threshold, F.lit(False)).alias("apart")
    )

    is_significant = F.col("apart")
    depth = F.col("depth")
    max_significant_depth = F.max(F.when(is_significant, depth)).over(
        Window.partitionBy(*_SHAPE_KEYS)
    )
    segment = F.when(
        is_significant.isNull() | (depth <= max_significant_depth), F.col("segment")
    ).otherwise(WILDCARD)
    ordered_segments = F.sort_array(F.collect_list(F.struct(depth, "name")))["name"]
    return (
        _left_join_lookup(tree, branches, "host", "node")
        .withColumn("name", segment)
        .groupBy(*_SHAPE_KEYS, "labelled", "bad")
        .agg(
            F.concat(F.lit("/"), F.array_join(ordered_segments, "/")).alias("template")
        )
    )


def _sum_labels(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    )


def _left_join_lookup(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Left join a materialized lookup, so Spark can broadcast it if small or else handle skew."""
    return df.join(materialize(lookup, "counts"), list(keys), "left")
