"""Detect and remove benchmark contamination in training documents, using only built-in Spark functions.

Texts are compared word by word. A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
Benchmark windows (word n-grams) are broadcast and joined to document windows by hash on the map side, so only hits
are shuffled. Each hit is verified against the actual words to rule out hash collisions.

Null text has no words, in both documents and the benchmark. A row's result depends only on its full text, so null or
duplicate ids and duplicate rows need no special handling. With an empty benchmark, no document is contaminated.
"""

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.tasks import store
from claimloom.operators.frames import union_by_name
from claimloom.operators.skew import join_lookup

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_ROW_OVERHEAD_BYTES, _ID_OVERHEAD_BYTES = 48, 16
BROADCAST_BYTES = 128 << 20


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _text_digest() -> Column:
    return F.unhex(F.sha2(_text_or_empty(), 256)).alias("digest")


def _lowercase_words() -> Column:
    return F.regexp_extract_all(
        F.translate(_text_or_empty(), ascii_uppercase, ascii_lowercase), F.lit(_WORD), 0
    ).alias("words")


def _explode_windows(rows: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per sliding ``window`` of ``length`` words, with its 1-based ``start``."""
    last_start = F.size("words") - F.col("length") + 1
    with_starts = rows.withColumn(
        "start", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
    )
    return with_starts.withColumn("window", F.slice("words", "start", "length"))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), _lowercase_words()).where(
        F.size("words") > 0
    )
    windows = _explode_windows(
        items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    )
    key_columns = [
        F.xxhash64("window").alias("hash"),
        F.array_join("window", " ").alias("phrase"),
    ]
    return windows.select(*key_columns, "length", "item_id")


def _find_phrase_matches(
    docs: DataFrame, phrases: DataFrame, lengths: list[int]
) -> DataFrame:
    tokenized = docs.select(_text_digest(), _lowercase_words()).withColumn(
        "length", F.explode(F.lit(lengths).cast("array<int>"))
    )
    joined = _explode_windows(tokenized).join(
        F.broadcast(phrases), F.xxhash64("window") == F.col("hash")
    )
    # Materialize first so Spark cannot push the filter into the join, which would build a string for every window.
    candidates = store(
        joined.select(
            "digest",
            "start",
            "length",
            "phrase",
            F.array_join("window", " ").alias("found"),
        )
    )
    return candidates.where(F.col("found") == F.col("phrase"))


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return ``digest``, ``hit_words`` and ``item_ids`` for each distinct contaminated text."""
    if window < 1:
        raise ValueError("window must be at least one word")
    windows = store(_benchmark_windows(benchmark, window))
    row_bytes = (
        F.octet_length(F.concat_ws("", "phrase", "item_id")) + _ROW_OVERHEAD_BYTES
    )
    total_bytes, lengths = windows.agg(
        F.sum(row_bytes), F.collect_set("length")
    ).first()
    phrases = windows.select("hash", "phrase").distinct()
    num_shards = ceil((total_bytes or 1) / broadcast_bytes)
    shards = [
        phrases.where(F.pmod("hash", F.lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    ]
    hits = union_by_name(
        _find_phrase_matches(docs, shard, sorted(lengths)) for shard in shards
    )

    spans = F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
    hit_words = hits.groupBy("digest").agg(
        F.sort_array(F.array_distinct(F.flatten(spans))).alias("hit_words")
    )
    phrase_items = windows.select("phrase", "item_id").distinct()
    can_broadcast = num_shards == 1
    # A leaked passage can appear in any fraction of the documents, so its phrases can be hot join keys.
    items = join_lookup(
        hits.select("digest", "phrase").distinct(),
        phrase_items,
        ["phrase"],
        "inner",
        may_broadcast=can_broadcast,
    )
    items = items.groupBy("digest").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return store(hit_words.join(items, "digest"))


def _join_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int, how: str
) -> DataFrame:
    """Join documents to their hits, nesting the input columns in a ``document`` struct to avoid name collisions."""
    hits = _find_hits(docs, benchmark, window, broadcast_bytes)
    # Consecutive positions compress so well that the stored size is a poor estimate of the broadcast size.
    ids_bytes = F.octet_length(
        F.array_join("item_ids", "")
    ) + _ID_OVERHEAD_BYTES * F.size("item_ids")
    [total_bytes] = hits.agg(
        F.sum(2 * _ROW_OVERHEAD_BYTES + 4 * F.size("hit_words") + ids_bytes)
    ).first()
    keyed_docs = docs.select(_text_digest(), F.struct("*").alias("document"))
    return join_lookup(
        keyed_docs,
        hits,
        ["digest"],
        how,
        may_broadcast=(total_bytes or 0) <= broadcast_bytes,
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids``, overwriting any existing columns with those names.

    A window is ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the entire item if it
    is shorter. ``hit_words`` holds the 1-based positions of all words covered by a matching window. ``item_ids`` holds
    the distinct ids of the matched items as sorted strings; items with a null id still match but are not listed.

    If the benchmark windows exceed ``broadcast_bytes``, they are broadcast in shards, with one document scan per shard.
    """
    marked = _join_hits(
        docs.drop("n_words", "hit_words", "item_ids"),
        benchmark,
        window,
        broadcast_bytes,
        "left",
    )
    hit_columns = [
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    return marked.select("document.*", *hit_columns).withColumn(
        "n_words", F.regexp_count(_text_or_empty(), F.lit(_WORD)).cast("long")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop rows in which ``mark_contamination`` would flag any word, returning the rest unchanged."""
    return _join_hits(docs, benchmark, window, broadcast_bytes, "left_anti").select(
        "document.*"
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove the words that ``mark_contamination`` would flag, with their trailing separators. All rows are kept."""
    text = F.col("document.text")
    # Piece 0 is the text before the first word, so a word's 1-based position equals its piece index.
    prefix = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    pieces = F.array_prepend(
        F.regexp_extract_all(text, F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0), prefix
    )
    marked = _join_hits(docs, benchmark, window, broadcast_bytes, "left")
    marked = marked.withColumn("pieces", F.when(F.col("hit_words").isNotNull(), pieces))
    clean_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("pieces") - 1), "hit_words"
    )
    clean_text = F.array_join(
        F.transform(clean_indices, lambda index: F.col("pieces")[index]), ""
    )
    return marked.select(
        F.col("document").withField("text", F.coalesce(clean_text, text)).alias("cut")
    ).select("cut.*")
