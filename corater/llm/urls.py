"""URL filtering: hand-written site rules first, then association rules mined from labelled URLs.

Uses only DataFrame operations, with no Python UDFs.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    explode_outer,
    format_string,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from corater.llm.frames import checkpoint
from corater.operators.partitioning import lookup_join, get_parallelism, spread

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_RULE_SCHEMA = "tokens array<string>, support bigint, confidence double"

# The low bits of `monotonically_increasing_id`, which hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into its ASCII-lowercased host, path and query. All are empty if the URL is null or has no `://`."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path, query


def tokenize_url(url: Column) -> Column:
    """Extract a URL's distinct alphabetic tokens, prefixed by component, e.g. `host:casino` or `query:ref`."""

    def tokenize_part(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(*map(tokenize_part, ("host", "path", "query"), split_url(url)))
    )


def mine_block_rules(
    labelled: DataFrame,
    *,
    min_support: float = 0.002,
    min_count: int = 5,
    min_confidence: float = 0.9,
    max_itemsets: int = 10_000_000,
) -> DataFrame:
    """Mine sets of `tokens` that predict `blocked` from `url`, with their `support` and `confidence`.

    A rule is a token set that occurs in at least a `min_support` fraction and at least `min_count` of the blocked URLs,
    and whose Laplace-corrected confidence reaches `min_confidence` while no proper subset's does. All rules are found,
    regardless of URL length. A token that meets the confidence threshold alone appears in no other rule. All other
    rules are contained in the itemsets that FP-growth mines from the blocked URLs, where tokens that always co-occur
    are merged into one item. The number of itemsets grows exponentially when many tokens are frequent in nearly all
    combinations. Rather than dropping rules, the job fails once a task exceeds `max_itemsets`.

    URLs are deduplicated, and a URL is blocked if any of its labels is true. Rows with a null `url` or `blocked` are
    ignored. Returns no rules if there are no blocked URLs.
    """
    url_labels = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    baskets = checkpoint(
        url_labels.withColumn("basket", tokenize_url(col("url"))), "baskets"
    )
    n_blocked = baskets.filter("blocked").count()
    support_threshold = max(min_count, min_support * n_blocked, 1)
    if n_blocked < support_threshold:
        return (
            baskets.select(lit(None).cast(f"struct<{_RULE_SCHEMA}>").alias("rule"))
            .select("rule.*")
            .limit(0)
        )

    entries = baskets.select("url", "blocked", explode("basket").alias("token"))
    tokens = _find_frequent_tokens(entries, support_threshold)
    is_confident = _confidence() >= min_confidence
    rules = [tokens.filter(is_confident).withColumn("tokens", array("token"))]
    if not (weak_tokens := tokens.filter(~is_confident)).isEmpty():
        weak_entries = lookup_join(entries, weak_tokens, ["token"], ["url"])
        itemsets = _frequent_itemsets(
            weak_entries.filter("blocked"), support_threshold, max_itemsets
        )
        rules += _generate_minimal_rules(
            itemsets, weak_tokens, weak_entries.filter("NOT blocked"), is_confident
        )
    scored_rules = (
        df.select("tokens", "support", _confidence().alias("confidence"))
        for df in rules
    )
    return checkpoint(reduce(DataFrame.union, scored_rules), "rules")


def judge_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], block_rules: DataFrame
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, longest matching site `rule` and `verdict` (allow or block).

    If no site rule matches, a URL is blocked when it contains all tokens of any rule in `block_rules`. `mined_rule` and
    `confidence` describe the highest-confidence match, with ties broken by support and then tokens, both descending.
    Among site rules of equal length, the first listed takes precedence.

    A URL that is null or has no `://` gets an empty host and path and is allowed. Each input row produces one output
    row, including duplicates and rows with a null id, so empty input produces empty output. Long URLs are not
    truncated, and other columns are ignored.
    """
    rows = pages.select(struct("page_id", "url").alias("page"))
    matches = _match_rules(
        rows.withColumn("basket", tokenize_url(col("page.url"))), block_rules
    )
    best_matches = matches.groupBy("page").agg(
        F.max(struct("confidence", "support", "tokens")).alias("mined")
    )
    host, path, _ = split_url(col("page.url"))
    parsed = rows.join(best_matches, "page", "left").withColumns(
        {"host": host, "path": path}
    )
    mined_verdict = when(col("mined").isNull(), "allow").otherwise("block")
    return parsed.withColumn("site", _longest_rule_match(site_rules)).select(
        "page.page_id",
        "host",
        "path",
        "site.rule",
        coalesce("site.verdict", mined_verdict).alias("verdict"),
        array_join("mined.tokens", " & ").alias("mined_rule"),
        "mined.confidence",
    )


def _confidence() -> Column:
    return (col("support") + 1) / (col("support") + col("n_allowed") + 2)


def _find_frequent_tokens(entries: DataFrame, least: float) -> DataFrame:
    """Return each frequent `token` with its `support`, allowed URL count `n_allowed`, `item` and sort key `label`.

    `item` is a fingerprint of the blocked URLs containing the token: their count plus a 128-bit combined hash.
    """
    hashes = (
        bit_xor(when(col("blocked"), xxhash64(lit(seed), "url"))) for seed in range(2)
    )
    token_counts = entries.groupBy("token").agg(
        count_if("blocked").alias("support"),
        count_if(~col("blocked")).alias("n_allowed"),
        format_string("%019d-%x-%x", count_if("blocked"), *hashes).alias("item"),
    )
    # Sorting by label puts the rarest token first and keeps tokens of the same item adjacent.
    labelled = token_counts.withColumn("label", concat_ws(" ", "item", "token"))
    return checkpoint(labelled.filter(col("support") >= least), "tokens")


def _frequent_itemsets(
    entries: DataFrame, least: float, max_itemsets: int
) -> DataFrame:
    """Run FP-growth and return the sorted sets of `items` whose `support` (URL count) is `least` or more."""
    transactions = checkpoint(
        entries.groupBy("url").agg(collect_set("item").alias("items")).drop("url"),
        "transactions",
    )
    min_support = least / max(transactions.count(), least) * (1 - 1e-12)
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=get_parallelism(entries))
        .fit(transactions)
        .freqItemsets
    )
    exceeds_limit = (
        monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) >= max_itemsets
    )
    error = raise_error(
        f"A task found over {max_itemsets} frequent itemsets; raise min_support or max_itemsets."
    )
    support = when(exceeds_limit, error).otherwise(col("freq"))
    return checkpoint(
        itemsets.select(sort_array("items").alias("items"), support.alias("support")),
        "itemsets",
    )


def _generate_minimal_rules(
    itemsets: DataFrame,
    weak_tokens: DataFrame,
    allowed_entries: DataFrame,
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Yield the minimal token sets from `itemsets` that meet the confidence threshold, shortest first.

    The itemsets supply every candidate and its support, so only allowed URLs need counting. A candidate is extended
    while it is below the threshold and each of its tokens excludes at least one allowed URL. A token that excludes none
    is redundant: any superset would have at least the same confidence without it.
    """
    last_items = itemsets.withColumn("item", element_at("items", -1))
    last_items = lookup_join(
        last_items, weak_tokens.select("item", "label"), ["item"], ["items"]
    )
    # The next token either belongs to the candidate's last item or adds the last item of a larger itemset.
    prefix = explode(array("items", array_remove("items", col("item")))).alias("items")
    extensions = checkpoint(
        last_items.select(prefix, "label", col("items").alias("reached"), "support"),
        "steps",
    )
    baskets = allowed_entries.groupBy("url").agg(
        sort_array(collect_list("label")).alias("basket")
    )
    baskets = spread(checkpoint(baskets.groupBy("basket").count(), "baskets"), "basket")
    subsets = transform("tokens", lambda label: array_remove("tokens", label))
    raw_tokens = transform("tokens", lambda label: substring_index(label, " ", -1))

    frontier = weak_tokens.select(
        array("label").alias("tokens"), array("item").alias("items"), "n_allowed"
    )
    while not frontier.isEmpty():
        extended = frontier.join(extensions, "items").filter(
            col("label") > element_at("tokens", -1)
        )
        extended = checkpoint(
            extended.selectExpr(
                "array_append(tokens, label) AS tokens", "reached AS items", "support"
            ),
            "new",
        )
        counts = (
            _match_rules(baskets, extended.select("tokens"))
            .groupBy("tokens")
            .agg(F.sum("count").alias("n_allowed"))
        )
        candidates = extended.join(counts, "tokens", "left").fillna({"n_allowed": 0})
        subset_counts = frontier.selectExpr(
            "tokens AS subset", "n_allowed AS n_allowed_without"
        )
        with_subsets = candidates.withColumn("subset", explode(subsets)).join(
            subset_counts, "subset"
        )
        nonredundant_counts = (
            with_subsets.filter("n_allowed < n_allowed_without")
            .groupBy(*candidates.columns)
            .count()
        )
        pruned = checkpoint(
            nonredundant_counts.filter(col("count") == size("tokens")), "combinations"
        )
        yield pruned.filter(is_confident).withColumn("tokens", raw_tokens)
        frontier = pruned.filter(~is_confident).select(*frontier.columns)


def _match_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose `tokens` are all in its `basket`.

    The inverted index keys each rule only by its rarest token, so common tokens such as `host:com` match few rules.
    """
    index = rules.withColumn("token", col("tokens")[0])
    candidates = lookup_join(
        rows.withColumn("token", explode_outer("basket")),
        index,
        ["token"],
        rows.columns,
    )
    return candidates.filter(size(array_except("tokens", "basket")) == 0).drop("token")


def _longest_rule_match(site_rules: Sequence[SiteRule]) -> Column:
    def build_result(rule: str, verdict: str) -> Column:
        return struct(lit(rule).alias("rule"), lit(verdict).alias("verdict"))

    dotted_host = concat(lit("."), "host")
    cases = when(lit(False), build_result("", ""))
    for verdict, host, path in sorted(
        site_rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        is_match = dotted_host.endswith(f".{host}") & col("path").startswith(path)
        cases = cases.when(is_match, build_result(host + path, verdict))
    return cases
