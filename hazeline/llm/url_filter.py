"""Match URLs against allow and block rules via hashed lookup expressions, using only DataFrame operations.

A rule matches a URL if and only if it equals one of the URL's expressions: a host suffix followed by a path prefix.
That turns matching into equi-joins. The first join key is a four-byte prefix of each expression's SHA-256, which keeps
even a very long rule list small enough to broadcast. The few remaining candidates are verified on the full digest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    conv,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    substring,
    substring_index,
    translate,
    unhex,
)

from hazeline.llm.rows import pack_rows, text_or_empty, unpack_rows
from hazeline.operators.joins import lookup_join
from hazeline.runtime.scratch import materialize

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
HASH_PREFIX_BYTES = 4


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to a `/`, `?` or `#`. Empty if there is no `://`."""
    return _ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a `?` or `#`. Empty if there is no `://`."""
    return regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    *,
    url: str = "url",
    prefix_bytes: int = HASH_PREFIX_BYTES,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` to every row of `pages`.

    `rules` has `host`, `path` and a `verdict` of `allow` or `block`; any other verdict is an error. A rule matches its
    host and all subdomains if the URL's path starts with the rule's. The longest match takes precedence, with ties
    broken by the longer host, then by `block`. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL has an empty host and path. A rule without a host is ignored, and one without a path matches every path.
    Duplicate pages are preserved, and rules are deduplicated. Either table may be empty and URLs may have any length.
    The four output columns overwrite input columns of the same name; all others pass through.
    """
    rules, rule_lengths = _compile_rules(rules, prefix_bytes)
    url_col = text_or_empty(url)
    # URLs that share this many host labels and path characters match the same rules, so they share a join key.
    keyed_pages = pack_rows(
        pages, host=url_host(url_col), path=url_path(url_col)
    ).withColumns(
        {
            "host_end": substring_index(
                "host", ".", -max(rule_lengths["labels"], default=1)
            ),
            "path_start": substring("path", 1, max(rule_lengths["lengths"], default=1)),
        }
    )
    join_keys = ["host_end", "path_start"]
    expressions = _expand_url_expressions(
        materialize(keyed_pages.select(join_keys).distinct()), rule_lengths
    ).withColumns(_hash_columns(prefix_bytes))
    candidates = lookup_join(
        expressions,
        materialize(rules.select("hash_prefix").distinct()),
        ["hash_prefix"],
        "inner",
    )
    matches = lookup_join(
        candidates.select(*join_keys, "digest"),
        rules.drop("hash_prefix"),
        ["digest"],
        "inner",
    )
    precedence = "struct(length(rule), labels, verdict = 'block')"
    best_matches = matches.groupBy(join_keys).agg(
        expr(f"max_by(struct(rule, verdict), {precedence}) AS best")
    )
    classified = lookup_join(
        keyed_pages, materialize(best_matches), join_keys
    ).withColumns(
        {"rule": col("best.rule"), "verdict": coalesce("best.verdict", lit(default))}
    )
    return unpack_rows(classified, "host", "path", "rule", "verdict")


def _compile_rules(
    rules: DataFrame, prefix_bytes: int
) -> tuple[DataFrame, dict[str, list[int]]]:
    """Hash the rules and collect their distinct label counts and path lengths (bounded by the longest rule's length)."""
    validated_verdict = "IF(verdict IN ('allow', 'block'), verdict, raise_error('A verdict must be allow or block')) AS verdict"
    normalized = rules.select(
        _ascii_lower(text_or_empty("host")).alias("suffix"),
        text_or_empty("path").alias("prefix"),
        expr(validated_verdict),
    )
    hashed = (
        normalized.where("suffix <> ''")
        .distinct()
        .withColumns(_hash_columns(prefix_bytes))
    )
    with_lengths = hashed.selectExpr(
        "hash_prefix",
        "digest",
        "verdict",
        "concat(suffix, prefix) AS rule",
        "size(split(suffix, '[.]')) AS labels",
        "length(prefix) AS path_length",
    )
    compiled = materialize(with_lengths)
    rule_lengths = compiled.agg(
        collect_set("labels").alias("labels"),
        collect_set("path_length").alias("lengths"),
    )
    return compiled, rule_lengths.first().asDict()


def _expand_url_expressions(
    url_keys: DataFrame, rule_lengths: dict[str, list[int]]
) -> DataFrame:
    """Explode each URL key into the host `suffix` and path `prefix` pairs whose lengths occur in the rules."""
    label_counts, path_lengths = (
        lit(sorted(rule_lengths[name])).cast("array<int>")
        for name in ("labels", "lengths")
    )
    return (
        url_keys.withColumn(
            "n_labels",
            explode(
                F.filter(label_counts, lambda n: n <= size(split("host_end", "[.]")))
            ),
        )
        .withColumn(
            "n_chars",
            explode(F.filter(path_lengths, lambda n: n <= length("path_start"))),
        )
        .selectExpr(
            "host_end",
            "path_start",
            "substring_index(host_end, '.', -n_labels) AS suffix",
            "left(path_start, n_chars) AS prefix",
        )
    )


def _hash_columns(prefix_bytes: int) -> dict[str, Column]:
    # A URL's host and path never contain a question mark, so it is an unambiguous delimiter.
    digest = unhex(sha2(concat_ws("?", "suffix", "prefix"), 256))
    return {
        "digest": digest,
        "hash_prefix": conv(F.hex(substring(digest, 1, prefix_bytes)), 16, 10).cast(
            "bigint"
        ),
    }


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
