"""Point-in-time filtering of captured URLs against blocklists and allowlists as of fetch time.

A list is a table of timestamped entries:

``rule``        a host, which also matches its subdomains, or a host and a path, which matches
                everything under that path
``action``      ``block``, ``allow`` or ``remove``, which removes the rule from the list
``category``    why the rule is listed
``listed_at``   when the entry takes effect
``expires_at``  when the entry expires; null if it never does

This module uses only DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.identity import unpack_with_overrides
from ludolake.llm.running import group_running_max
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.rows import drop_nulls

# In ascending precedence, to break ties between entries with the same rule and timestamp.
ACTIONS = ("remove", "allow", "block")

# Matches a URL's scheme, user info, host (group 1), port and path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9a-f:.]*+\]|[^/?#:\s]*+)(?::[0-9]*+)?([^?#\s]*+)"
)
_IP_HOST_PATTERN = r"^(\[.*|[0-9.]+)$"
# Decoding an escaped slash or percent sign would change the meaning of the URL.
_PRESERVED_ESCAPES = "2f|25"


def _percent_decode(text: Column) -> Column:
    """Percent-decode lowercase text, decoding only ASCII escapes if the result is invalid UTF-8."""

    def decode(first_digit: str) -> Column:
        escaped = F.regexp_replace(
            text, f"%(?={_PRESERVED_ESCAPES})|%(?!{first_digit}[0-9a-f])", "%25"
        )
        return F.lower(F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2b"))))

    fully_decoded = decode("[0-9a-f]")
    return (
        F.when(~text.contains("%"), text)
        .when(fully_decoded.contains("\N{REPLACEMENT CHARACTER}"), decode("[0-7]"))
        .otherwise(fully_decoded)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    # Browsers treat backslashes as slashes and ignore tabs and line breaks.
    normalized = F.lower(F.translate(url, "\\\t\n\r", "/"))
    return _percent_decode(F.regexp_extract(normalized, _URL_PATTERN, group))


def _split(text: Column, separator: str) -> Column:
    return F.array_remove(F.split(text, separator), "")


def _host_labels(url: Column) -> Column:
    """Split the host into labels. An IP address has no parent domains, so it is a single label."""
    host = _extract_url_part(url, 1)
    return F.when(host.rlike(_IP_HOST_PATTERN), F.array(host)).otherwise(
        _split(host, r"\.")
    )


def _path_segments(url: Column) -> Column:
    """Split the path into segments, resolving the dot segments ``.`` and ``..``."""

    def prepend(acc: Column, segment: Column) -> Column:
        skip_count = acc.undone + F.when(segment == "..", 1).otherwise(-1)
        path = F.when(skip_count < 0, F.concat_ws("/", segment, acc.path)).otherwise(
            acc.path
        )
        return F.struct(
            F.greatest(skip_count, F.lit(0)).alias("undone"), path.alias("path")
        )

    segments = F.array_remove(_split(_extract_url_part(url, 2), "/"), ".")
    initial = F.struct(F.lit(0).alias("undone"), F.lit("").alias("path"))
    resolved = F.aggregate(F.reverse(segments), initial, prepend).path
    return F.when(F.array_contains(segments, ".."), _split(resolved, "/")).otherwise(
        segments
    )


def _build_rule_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the ``[valid_from, valid_to)`` intervals in which each rule blocked or allowed URLs.

    An entry is valid until it expires or is superseded by the next one for its rule; ``valid_to``
    is null if neither happens. Rules and URLs are normalized by ignoring case, scheme, port, query
    and empty parts, and resolving percent escapes and dot segments. Entries without a host, a
    timestamp or a known action are ignored, and duplicates count once.
    """
    parsed = entries.select(
        _host_labels(F.col("rule")).alias("labels"),
        _path_segments(F.col("rule")).alias("segments"),
        F.lower(F.trim("action")).alias("action"),
        F.col("category").cast("string").alias("category"),
        F.col("listed_at").try_cast("timestamp").alias("valid_from"),
        F.col("expires_at").try_cast("timestamp").alias("expires_at"),
    )
    valid_entries = drop_nulls(parsed, "valid_from").filter(
        (F.size("labels") > 0) & F.col("action").isin(*ACTIONS)
    )
    precedence_key = F.struct(
        F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("precedence"),
        F.isnull("expires_at").alias("lasting"),
        "expires_at",
        "action",
        "category",
    )
    changes = valid_entries.groupBy(
        _build_rule_key(F.col("labels"), F.col("segments")).alias("rule"),
        F.size("labels").alias("host_depth"),
        F.size("segments").alias("path_depth"),
        "valid_from",
    ).agg(F.max(precedence_key).alias("entry"))
    # An exclusive running max over negated timestamps gives each rule's next change.
    with_sort_key = changes.withColumn("countdown", -F.unix_micros("valid_from"))
    with_next_change = group_running_max(
        with_sort_key, "rule", ["countdown"], "countdown", "next", inclusive=False
    )
    intervals = with_next_change.select(
        "rule",
        "host_depth",
        "path_depth",
        "entry.action",
        "entry.category",
        "valid_from",
        F.least(F.timestamp_micros(-F.col("next")), "entry.expires_at").alias(
            "valid_to"
        ),
    )
    return intervals.filter(
        (F.col("action") != "remove") & _is_unexpired_at("valid_to", "valid_from")
    )


def _is_unexpired_at(expiry_col: str, timestamp_col: str) -> Column:
    return F.isnull(expiry_col) | (F.col(timestamp_col) < F.col(expiry_col))


def _expand_candidate_rules(
    fetches: DataFrame, host_depth: int, path_depth: int
) -> DataFrame:
    """Explode each fetch into one row per ``rule`` that could match it, up to the given depths."""
    labels = F.col("labels")
    segments = F.col("segments")
    label_counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(host_depth)))
    segment_counts = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(path_depth)))
    rule = _build_rule_key(
        F.slice(labels, -F.col("label_cnt"), "label_cnt"),
        F.slice(segments, 1, "segment_cnt"),
    )
    return (
        fetches.withColumn("labels", _host_labels(F.col("url")))
        .withColumn("segments", _path_segments(F.col("url")))
        .filter(F.size(labels) > 0)
        .withColumn("label_cnt", F.explode(label_counts))
        .withColumn("segment_cnt", F.explode(segment_counts))
        .select(*fetches.columns, rule.alias("rule"))
    )


def _join_active_entries(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to the ``entry`` that was active for its rule at fetch time.

    Candidates and intervals are unioned into one timeline per rule, and the latest interval is
    forward-filled. The cost stays linear even for a host with many fetches and many changes.
    """
    interval_starts = intervals.select(
        "rule",
        F.col("valid_from").alias("fetched_at"),
        F.struct(
            "host_depth",
            "path_depth",
            "valid_from",
            "valid_to",
            "rule",
            "action",
            "category",
        ).alias("opened"),
    )
    # Interval starts have a null URL, so they sort before fetches with the same timestamp.
    timeline = candidates.unionByName(interval_starts, allowMissingColumns=True)
    filled = group_running_max(
        timeline, "rule", ["fetched_at", "url"], "opened", "entry"
    )
    return drop_nulls(filled, "url", "entry").filter(
        _is_unexpired_at("entry.valid_to", "fetched_at")
    )


def _with_most_specific_entry(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture as a ``row`` struct, with its most specific active ``entry``."""
    intervals = materialize(build_validity_intervals(entries))
    host_depth, path_depth = intervals.agg(
        F.max("host_depth"), F.max("path_depth")
    ).first()
    join_keys = ["url", "fetched_at"]
    packed = captures.select(
        F.struct("*").alias("row"),
        F.col("url").cast("string").alias("url"),
        F.col("fetched_at").try_cast("timestamp").alias("fetched_at"),
    )
    candidates = _expand_candidate_rules(
        drop_nulls(packed.select(*join_keys)).distinct(),
        host_depth or 1,
        path_depth or 0,
    )
    matched = lookup(
        candidates, intervals.select("rule").distinct(), "rule", "left_semi"
    )
    best_matches = (
        _join_active_entries(matched, intervals)
        .groupBy(*join_keys)
        .agg(F.max("entry").alias("entry"))
    )
    return lookup(packed, best_matches, join_keys, "left")


def _is_blocked() -> Column:
    return F.col("entry.action").eqNullSafe("block")


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching rule to each capture (``url``, ``fetched_at``).

    Among the rules active at fetch time, the longest host takes precedence, then the longest path.
    The match is returned as ``rule``, ``category``, ``valid_from`` and ``valid_to``. Captures with
    no matching rule, or a null or unparseable URL or timestamp, are not blocked. Each input row is
    returned exactly once, including duplicates. Existing columns with these names are overwritten.
    """
    rule_cols = {
        name: F.col("entry")[name]
        for name in ("rule", "category", "valid_from", "valid_to")
    }
    columns = unpack_with_overrides(
        F.col("row"), captures.columns, blocked=_is_blocked(), **rule_cols
    )
    return _with_most_specific_entry(captures, entries).select(*columns)


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop captures that ``flag_blocked_captures`` marks as blocked, keeping the input columns."""
    return (
        _with_most_specific_entry(captures, entries)
        .filter(~_is_blocked())
        .select("row.*")
    )
