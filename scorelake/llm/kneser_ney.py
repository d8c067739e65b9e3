"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Texts are lowercased (A-Z only), split on ASCII whitespace and terminated with an end token. Start
tokens pad the context of the first words. No n-grams are pruned.

The model stores counts and interpolates at scoring time, so training needs no join. Each order
takes one shuffle: the task that aggregates a shard of n-grams writes their hash array and emits
continuation counts and context statistics for the next lower order. Records are combined map-side
and partitioned by the hash of the whole n-gram, so frequent words and phrases do not cause skew.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from scorelake.folders import to_absolute_path, get_hadoop_fs_and_path
from scorelake.llm.arrays import ascending, extend_hashes, hash_rows, find_run_starts
from scorelake.llm.batches import map_batches, map_texts, slice_by_bytes, utf8
from scorelake.llm.exchange import BLOCKS_SCHEMA, Blocks, Exchange, Shard
from scorelake.llm.files import distribute_to_executors, open_file, publishing
from scorelake.llm.hash_arrays import HashArrays, MappedArrays
from scorelake.operators.scratch import ScratchDir

# Words never contain whitespace, so these special tokens cannot collide with one.
_START, _END = b"\t", b"\n"
_START_ID = 1
_COUNTING_BATCH_BYTES = 2**23
_SCORING_BATCH_BYTES = 3 * 2**20
_RECORDS_PER_MERGE = 2**21
_SCORES_SCHEMA = (
    "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a trained model whose counts are stored in ``folder``.

    Attributes:
        tokens: Total number of tokens in the training texts.
        words: Number of distinct tokens (the vocabulary size).
        discounts: For each order from 1, the discounts for counts of 0, 1, 2, and 3 or more.
        empty_context: The sum of the unigram counts, and how many are 1, 2, and 3 or more.
    """

    folder: str
    order: int
    shard_bits: int
    tokens: int = 0
    words: int = 0
    discounts: list[list[float]] | None = None
    empty_context: list[int] | None = None

    @property
    def vocabulary(self) -> HashArrays:
        """Lookup table of token ids and counts. Frequent tokens get small, compressible ids."""
        return HashArrays(self._part("words"), "words", self.shard_bits, stored_bits=64)

    def ngrams(self, length: int) -> HashArrays:
        """Return the lookup table of n-gram counts and, for lower orders, context statistics.

        Lower orders store continuation counts: the number of distinct words preceding the n-gram.
        """
        return HashArrays(self._part("ngrams"), f"order{length}", self.shard_bits)

    def _part(self, name: str) -> str:
        # Spark identifies the directories it distributes to executors by basename only.
        return f"{self.folder}/{name}-{self.folder.rpartition('/')[2]}"


def train_language_model(
    docs: DataFrame,
    *,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 12 * 2**20,
) -> LanguageModel:
    """Train a language model by counting the n-grams in every row of ``docs``.

    A null or empty text contributes one end token, and duplicate rows are counted each time. A
    model trained on no rows has an empty vocabulary and assigns probability 1 to every text.

    Args:
        folder: A new shared directory for the model. Defaults to a scratch directory that lasts
            for the lifetime of the application.
        shard_bytes: Bytes of text per counting task. A task needs about 20 times as much memory.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    texts_df = docs.select(utf8("text").alias("text"))
    (total_bytes,) = texts_df.agg(F.sum(F.length("text") + 1)).first()
    folder = to_absolute_path(folder) if folder else ScratchDir(spark).folder
    model = LanguageModel(
        folder, order, max(3, ((total_bytes or 0) // shard_bytes).bit_length())
    )
    exchange = Exchange(2**model.shard_bits)
    for table in (model.vocabulary, model.ngrams(order)):
        fs, path = get_hadoop_fs_and_path(spark, table.folder)
        if fs.exists(path):
            raise FileExistsError(f"{folder} holds a model already.")
        fs.mkdirs(path)

    blocks = map_batches(texts_df, partial(_count_tokens, model), BLOCKS_SCHEMA)
    totals_df = exchange.receive(
        blocks, partial(_store_tokens, model), "tokens long, words long"
    )
    num_tokens, vocab_size = totals_df.groupBy().sum().first()
    distribute_to_executors(spark, model.vocabulary.folder)

    blocks = map_batches(texts_df, partial(_count_ngrams, model), BLOCKS_SCHEMA)
    for length in range(order, 0, -1):
        blocks = exchange.receive(
            blocks, partial(_store_ngrams, model, length), BLOCKS_SCHEMA
        )
    blocks.write.format("noop").mode("append").save()
    distribute_to_executors(spark, model.ngrams(order).folder)

    model = _estimate_discounts(
        spark, replace(model, tokens=num_tokens, words=vocab_size)
    )
    with publishing(f"{folder}/model.json") as sink:
        sink.write(json.dumps(asdict(model)).encode())
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a previously trained model from ``folder`` and distribute it to the executors."""
    with open_file(f"{to_absolute_path(folder)}/model.json") as source:
        model = LanguageModel(**json.loads(source.read()))
    for table in (model.vocabulary, model.ngrams(model.order)):
        distribute_to_executors(spark, table.folder)
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the likelihood of each row's text under ``model``, without a shuffle.

    Returns ``doc_id``; ``n_tokens``; ``n_known``, the number of in-vocabulary tokens; ``score``,
    the log10 probability; ``base_score``, the same under a unigram model with add-0.5 smoothing;
    and ``perplexity``. A null or empty text is scored as one end token. Duplicate rows are kept.
    """
    ngrams = [MappedArrays(model.ngrams(length + 1)) for length in range(model.order)]
    score_fn = partial(_score, model, MappedArrays(model.vocabulary), ngrams)
    scores = map_texts(score_fn, _SCORES_SCHEMA, "text", max_bytes=_SCORING_BATCH_BYTES)
    perplexity = F.pow(10, -F.col("scores.score") / F.col("scores.n_tokens")).alias(
        "perplexity"
    )
    return docs.select("doc_id", scores.alias("scores")).select(
        "doc_id", "scores.*", perplexity
    )


def _tokenize(
    texts: Iterable[bytes], num_start_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return the distinct token hashes and each token's index into them."""
    # Uppercase letters are safe placeholders for the special tokens, as the text is lowercased.
    padded = b" ".join(
        b"S " * num_start_tokens + text.lower() + b" E" for text in texts
    ).lstrip()
    words = pc.ascii_split_whitespace(
        pa.array([padded], pa.large_binary()).view(pa.large_string())
    )
    encoded = words.values.view(pa.large_binary()).dictionary_encode()
    distinct_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
    digests = np.fromiter(
        map(xxh3_64_digest, distinct_tokens), "S8", len(distinct_tokens)
    )
    hashes = digests.view(">u8").astype(np.uint64)
    for placeholder, special_token in ((b"S", _START), (b"E", _END)):
        hashes[hashes == xxh3_64_intdigest(placeholder)] = xxh3_64_intdigest(
            special_token
        )
    return hashes, encoded.indices.to_numpy().astype(np.int64)


def _lookup_ids_and_counts(
    vocabulary: MappedArrays, token_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each token's id and count. Both are 0 for an out-of-vocabulary token."""
    ids, counts = vocabulary.look_up(hash_rows([token_hashes])).T
    ids[token_hashes == xxh3_64_intdigest(_START)] = _START_ID
    return ids, counts


def _aggregate_records(records: list[np.ndarray]) -> list[np.ndarray]:
    """Sum the last column grouped by the other columns, and order the result by key hash."""
    *key_columns, weights = records
    row_indices, sums = _sum_by_hash(hash_rows(key_columns), weights)
    return [*(column.take(row_indices) for column in key_columns), sums]


def _sum_by_hash(
    hashes: np.ndarray, weights: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index and the total weight for each distinct hash. Weights default to 1."""
    hashes, sort_indices = ascending(hashes)
    starts = find_run_starts(hashes)
    if weights is None:
        return sort_indices.take(starts), np.diff(starts, append=len(sort_indices))
    return sort_indices.take(starts), _sum_segments(weights.take(sort_indices), starts)


def _sum_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``values`` over the consecutive segments that begin at ``starts``."""
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums.take(starts), append=prefix_sums[-1])


def _combine_and_partition(
    target: HashArrays,
    key_columns: list[np.ndarray],
    tags: np.ndarray | None = None,
    weights: np.ndarray | None = None,
) -> Blocks:
    """Pre-aggregate records by key and tag, then partition them into shards by key."""
    hashes = hash_rows(key_columns)
    # A tag is too small to change a hash's sort order, so each shard's records stay contiguous.
    row_indices, sums = _sum_by_hash(
        hashes if tags is None else hashes + tags.astype(np.uint64), weights
    )
    columns = [
        column.take(row_indices)
        for column in (key_columns if tags is None else [*key_columns, tags])
    ]
    table = pa.table(
        {
            f"c{i}": _downcast_to_int32(column)
            for i, column in enumerate([*columns, sums])
        }
    )
    return Exchange(2**target.shard_bits).send(
        target.shard_of(hashes).take(row_indices), table
    )


def _downcast_to_int32(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to int32 if they fit, which halves the serialization cost."""
    return values.astype(
        np.int32 if values.max(initial=0) < 2**31 else np.int64, copy=False
    )


def _merge_shard_records(shard: Shard, columns: int) -> list[np.ndarray]:
    """Concatenate a shard's records, aggregating whenever too many rows are buffered."""
    chunks, pending_rows = [[np.zeros(0, np.int32)] * columns], 0
    for table in shard.tables():
        chunks.append([column.to_numpy() for column in table.columns])
        pending_rows += len(table)
        if pending_rows > _RECORDS_PER_MERGE:
            chunks, pending_rows = [
                _aggregate_records([np.concatenate(column) for column in zip(*chunks)])
            ], 0
    return [np.concatenate(column) for column in zip(*chunks)]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _COUNTING_BATCH_BYTES):
            yield batch["text"][row_slice].to_pylist()


def _count_tokens(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Blocks]:
    tokenized = (_tokenize(texts, 0) for texts in _runs(batches))
    for partial_counts in batched(
        ((hashes, np.bincount(indices)) for hashes, indices in tokenized), 6
    ):
        token_hashes, counts = map(np.concatenate, zip(*partial_counts))
        yield _combine_and_partition(model.vocabulary, [token_hashes], weights=counts)


def _store_tokens(model: LanguageModel, shard: Shard) -> Iterator[tuple[list, list]]:
    token_hashes, counts = _aggregate_records(_merge_shard_records(shard, columns=2))
    ranks = np.argsort(np.argsort(-counts, kind="stable")) + 1
    ids = ranks << model.shard_bits | shard.number
    model.vocabulary.write(
        shard.number, hash_rows([token_hashes]), np.column_stack([ids, counts])
    )
    yield [counts.sum()], [len(counts)]


def _count_ngrams(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Blocks]:
    """Emit count records for the highest-order n-grams.

    A record holds an n-gram's token ids, a tag and a value. Tag 0 adds the value to the n-gram's
    count. For any other tag k, the value is the number of distinct words that follow the n-gram
    with count k.
    """
    vocabulary = MappedArrays(model.vocabulary)
    for texts in _runs(batches):
        token_hashes, token_indices = _tokenize(texts, model.order - 1)
        ids = _lookup_ids_and_counts(vocabulary, token_hashes)[0].take(token_indices)
        ends = np.flatnonzero(ids != _START_ID)
        id_columns = [ids[ends - lag] for lag in reversed(range(model.order))]
        yield _combine_and_partition(
            model.ngrams(model.order), id_columns, np.zeros(len(ends), np.uint8)
        )


def _store_ngrams(model: LanguageModel, length: int, shard: Shard) -> Iterator[Blocks]:
    id_columns, counts = _write_ngrams(model, length, shard)
    if length > 1:
        yield _combine_and_partition(
            model.ngrams(length - 1), id_columns[1:], np.zeros(len(counts), np.uint8)
        )
        yield _combine_and_partition(
            model.ngrams(length - 1), id_columns[:-1], _downcast_to_int32(counts)
        )


def _write_ngrams(
    model: LanguageModel, length: int, shard: Shard
) -> tuple[list[np.ndarray], np.ndarray]:
    """Write a shard's hash array and return its n-grams and counts, excluding context-only ones."""
    *id_columns, tags, values = _merge_shard_records(shard, length + 2)
    hashes, sort_indices = ascending(hash_rows(id_columns))
    tags, values = tags.take(sort_indices), values.take(sort_indices).astype(
        np.int64, copy=False
    )
    starts = find_run_starts(hashes)
    context_weights = (
        [tags, tags == 1, tags == 2, tags >= 3] if length < model.order else []
    )
    rows = np.column_stack(
        [
            _sum_segments(values * weight, starts)
            for weight in [tags == 0, *context_weights]
        ]
    )
    model.ngrams(length).write(shard.number, hashes[starts], rows)
    nonzero_indices = np.flatnonzero(rows[:, 0])
    row_indices = sort_indices.take(starts.take(nonzero_indices))
    return [column.take(row_indices) for column in id_columns], rows[:, 0].take(
        nonzero_indices
    )


def _estimate_discounts(spark: SparkSession, model: LanguageModel) -> LanguageModel:
    def read_counts_of_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            for length in range(1, model.order + 1):
                rows, frequencies = MappedArrays(model.ngrams(length)).histogram(shard)
                yield np.full(len(frequencies), length), rows[:, 0], frequencies

    histogram_df = map_batches(
        spark.range(2**model.shard_bits),
        read_counts_of_counts,
        "length long, count long, ngrams long",
    )
    predicates = ["count = 1", "count = 2", "count >= 3", "count = 3", "count = 4"]
    sums = [F.expr(f"sum(if({predicate}, ngrams, 0))") for predicate in predicates]
    order_stats = sorted(
        histogram_df.groupBy("length")
        .agg(F.expr("sum(count * ngrams)"), *sums)
        .collect()
    )
    return replace(
        model,
        discounts=[_discounts(n1, n2, *rest) for _, _, n1, n2, _, *rest in order_stats],
        empty_context=list(order_stats[0][1:5]),
    )


def _discounts(*frequencies: int) -> list[float]:
    """Estimate discounts from the numbers of n-grams with counts 1 to 4.

    Falls back to fixed discounts if any frequency is zero or any estimate is not positive.
    """
    if all(frequencies):
        ratio = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
        estimates = [
            k - (k + 1) * ratio * frequencies[k] / frequencies[k - 1] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return [0.0, *estimates]
    return [0.0, 0.5, 1.0, 1.5]


def _score(
    model: LanguageModel,
    vocabulary: MappedArrays,
    ngrams: list[MappedArrays],
    texts: list[bytes],
) -> list[tuple]:
    token_hashes, token_indices = _tokenize(texts, model.order - 1)
    ids, unigram_counts = _lookup_ids_and_counts(vocabulary, token_hashes)
    hashes = hash_rows([ids])
    rows = ngrams[0].look_up(hashes).take(token_indices, axis=0)
    ids = ids.take(token_indices)
    hashes = hashes.take(token_indices)
    target_positions = np.flatnonzero(ids != _START_ID)

    probs = np.full(len(target_positions), 1 / (model.words + 1))
    context_stats = np.array([model.empty_context])
    for table, discounts in zip(ngrams, map(np.array, model.discounts)):
        if table is not ngrams[0]:
            hashes = extend_hashes(np.roll(hashes, 1), ids)
            rows = table.look_up(hashes)
        counts = rows[:, 0].take(target_positions)
        totals = context_stats[:, 0]
        mass = counts - discounts.take(counts, mode="clip")
        mass += context_stats[:, 1:] @ discounts[1:] * probs
        np.divide(mass, totals, out=probs, where=totals > 0)
        context_stats = rows.take(target_positions - 1, axis=0)[:, 1:]

    token_indices = token_indices.take(target_positions)
    base_probs = (unigram_counts + 0.5) / (model.tokens + 0.5 * (model.words + 1))
    ends = (
        np.flatnonzero((token_hashes == xxh3_64_intdigest(_END)).take(token_indices))
        + 1
    )
    starts = np.concatenate([[0], ends[:-1]])
    word_metrics = (unigram_counts > 0).astype(np.int64), np.log10(base_probs)
    token_metrics = *(values.take(token_indices) for values in word_metrics), np.log10(
        probs
    )
    sums = (np.add.reduceat(values, starts).tolist() for values in token_metrics)
    return list(zip((ends - starts).tolist(), *sums))
