"""Match receipts from re-uploaded POS journals against the sales history.

An upload assigns new IDs to most receipts, so matching is based on content. Each receipt is
indexed by an exact digest and several digests that each exclude one field, so two receipts that
differ only in that field share a digest. Only the smallest ID per digest is kept, which avoids a
many-to-many join between identical receipts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.keys import row_key
from tillroll.functions.logic import first_matching_label
from tillroll.policy import MAX_REKEYED_DAYS
from tillroll.sources.partitioning import hint_sort_merge
from tillroll.sources.schemas import TRANSACTION_ITEMS_SCHEMA, RECEIPTS_SCHEMA
from tillroll.sources.scratch import materialize

# Fields other than the date that may differ on re-entry, ordered by match likelihood.
FUZZY_MATCH_FIELDS = (
    "status",
    "payment_method",
    "loyalty_card",
    "lines",
    "customer_id",
)

_MATCH_FIELDS = (*RECEIPTS_SCHEMA.names[1:], "items", "lines")


def match_resent_receipts(
    resent: DataFrame,
    receipts: DataFrame,
    lines: DataFrame,
    max_days: int = MAX_REKEYED_DAYS,
) -> DataFrame:
    """Assign each resent record a ``verdict`` indicating whether it still needs to be loaded.

    Two receipts match if they have the same store, total and set of items, and differ in at most
    one of: status, payment method, loyalty card flag, customer, date (by up to ``max_days``), or
    line details. Comparisons are null-safe and ignore line order.

    KNOWN records exactly match the historical receipt ``matched_id``; REKEYED records match it
    except for the field in ``differs_in``. A match with the same transaction ID takes priority,
    followed by the smallest distance, then the smallest ID. The remaining records are REPEATED if
    they match an earlier one among them (``earlier_resend_id``), and MISSING otherwise. Anonymous
    single-item receipts can match by coincidence, so confidence increases with ``line_count``.
    """
    baskets = _baskets(resent.select("resend_id", F.inline("lines")), "resend_id")
    records = materialize(
        resent.drop("lines").join(baskets, "resend_id", "left"), "resent"
    )
    history = _get_history_candidates(records, receipts, lines, max_days)
    matched = materialize(
        _match_against_history(records, history, max_days), "known_resends"
    )
    duplicates = _match_within_upload(
        records.join(matched, "resend_id", "left_anti"), max_days
    )
    verdict_conditions = {
        "REKEYED": F.col("differs_in").isNotNull(),
        "KNOWN": F.col("matched_id").isNotNull(),
        "REPEATED": F.col("earlier_resend_id").isNotNull(),
        "MISSING": F.lit(True),
    }
    return (
        records.join(matched, "resend_id", "left")
        .join(duplicates, "resend_id", "left")
        .select(
            "resend_id",
            "transaction_id",
            "store_id",
            "transaction_date",
            "total_amount",
            F.coalesce("line_count", F.lit(0)).alias("line_count"),
            first_matching_label(verdict_conditions).alias("verdict"),
            "matched_id",
            "differs_in",
            "earlier_resend_id",
        )
    )


def _baskets(lines: DataFrame, key_col: str) -> DataFrame:
    """Return each basket's ``line_count`` and order-independent hashes of its items and lines."""
    item_hash = row_key("item_id").cast("decimal(28,0)")
    line_hash = row_key(*TRANSACTION_ITEMS_SCHEMA.names[1:]).cast("decimal(28,0)")
    items = lines.groupBy(key_col, "item_id").agg(
        F.count("*").alias("line_count"), F.sum(line_hash).alias("lines")
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("line_count", "lines"))
    return items.groupBy(key_col).agg(F.sum(item_hash).alias("items"), *sum_exprs)


def _get_history_candidates(
    records: DataFrame, receipts: DataFrame, lines: DataFrame, max_days: int
) -> DataFrame:
    """Return candidate historical receipts with their basket hashes.

    A candidate has the same store and total as a resent record, and a date within ``max_days``.
    """
    day_offsets = F.sequence(F.lit(-max_days), F.lit(max_days))
    dates = F.transform(
        day_offsets, lambda offset: F.date_add("transaction_date", offset)
    )
    candidate_keys = records.select(
        "store_id", "total_amount", F.explode(dates).alias("transaction_date")
    )
    blocking_key = row_key("store_id", "total_amount", "transaction_date")
    candidate_keys = candidate_keys.select(blocking_key.alias("payment")).distinct()
    headers = receipts.join(
        candidate_keys, blocking_key == F.col("payment"), "left_semi"
    )
    headers = materialize(headers, "nearby_headers")
    baskets = _baskets(
        lines.join(headers, "transaction_id", "left_semi"), "transaction_id"
    )
    return materialize(
        hint_sort_merge(headers).join(baskets, "transaction_id", "left"),
        "nearby_receipts",
    )


def _match_against_history(
    records: DataFrame, history: DataFrame, max_days: int
) -> DataFrame:
    """Return the best historical match for each record, omitting unmatched records."""
    index = _build_digest_index(history, "transaction_id")
    probes = _build_probe_digests(records, max_days)
    first_ids = index.groupBy("digest").agg(F.min("transaction_id").alias("matched_id"))
    same_id_matches = probes.join(index, ["transaction_id", "digest"], "left_semi")
    same_id_matches = same_id_matches.withColumn("matched_id", F.col("transaction_id"))
    id_differs = (F.col("matched_id") != F.col("transaction_id")).alias("is_other")
    best_match = F.min(
        F.struct(id_differs, "distance", "matched_id", "differs_in")
    ).alias("best")
    matches = (
        probes.join(first_ids, "digest")
        .unionByName(same_id_matches)
        .groupBy("resend_id")
        .agg(best_match)
    )
    return matches.select("resend_id", "best.matched_id", "best.differs_in")


def _match_within_upload(records: DataFrame, max_days: int) -> DataFrame:
    """Return duplicate records within the upload, each with the ID of its earliest match."""
    first_id = F.min("resend_id").alias("first_id")
    first_ids = (
        _build_digest_index(records, "resend_id").groupBy("digest").agg(first_id)
    )
    return (
        _build_probe_digests(records, max_days)
        .join(first_ids, "digest")
        .where(F.col("first_id") < F.col("resend_id"))
        .groupBy("resend_id")
        .agg(F.min("first_id").alias("earlier_resend_id"))
    )


def _build_digest_index(receipts: DataFrame, key_col: str) -> DataFrame:
    """Return one row per receipt key and ``digest``, covering exact and fuzzy matches."""
    digests = F.array(_match_digest(), *map(_match_digest, FUZZY_MATCH_FIELDS))
    return receipts.select(key_col, F.explode(digests).alias("digest"))


def _build_probe_digests(records: DataFrame, max_days: int) -> DataFrame:
    """Return the digests to look up for each record, with match distance and differing field."""
    match_rules = [(0, None, _match_digest())]
    match_rules += [
        (rank, field, _match_digest(field))
        for rank, field in enumerate(FUZZY_MATCH_FIELDS, 1)
    ]
    match_rules += [
        (
            len(FUZZY_MATCH_FIELDS) + abs(offset),
            "transaction_date",
            _match_digest(days_later=offset),
        )
        for offset in range(-max_days, max_days + 1)
        if offset
    ]
    probes = [
        F.struct(
            F.lit(distance).alias("distance"),
            F.lit(field).cast("string").alias("differs_in"),
            digest.alias("digest"),
        )
        for distance, field, digest in match_rules
    ]
    return records.select("resend_id", "transaction_id", F.inline(F.array(*probes)))


def _match_digest(excluded_field: str = "", days_later: int = 0) -> Column:
    """Return a 128-bit hash of the match fields, optionally excluding one or shifting the date."""
    fields = {name: F.col(name) for name in _MATCH_FIELDS if name != excluded_field}
    fields["transaction_date"] = F.date_add("transaction_date", days_later)
    serialized = F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items()))
    )
    return F.unhex(F.md5(F.concat(F.lit(excluded_field), serialized)))
