"""Score texts with a hidden Markov language model and a smoothed unigram baseline.

Each text is tokenized into ASCII-lowercased words followed by one end token. The hidden states emit frequent words
directly. Rare words back off to their suffix class and receive a smoothed share of its probability.
The word emission table grows with the corpus and is never collected to the driver: ``word_blocks`` distributes its
rows to the text blocks and aggregates the resulting Baum-Welch counts.
"""

import zlib
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    crc32,
    lit,
    log1p,
    monotonically_increasing_id,
    right,
    rint,
    zeroifnull,
)

from gridmill.llm.hmm import HiddenMarkovModel
from gridmill.llm.ordering import uniform
from gridmill.llm.word_blocks import (
    PARTIAL_SUMS_SCHEMA,
    WordBlocks,
    discarding_shuffles,
    encode_partial_sums,
)
from gridmill.llm.words import TokenizedTexts, as_numpy, split_words, text_or_empty
from gridmill.workspace import materialize, new_folder, scratch_scope, write_table

# Additive smoothing applied to every observed or expected count to avoid zero probabilities.
SMOOTHING = 0.1

# Words are never empty, so this cannot collide with a real word.
END_TOKEN = ""

# Per-token state posteriors are quantized to multiples of this, which compress far better than arbitrary floats.
COUNT_UNIT = 2**-10

CLASSES = 1024
BLOCK_BYTES = 16 << 20

_SUFFIX_LENGTH = 3
# Initialize states to be sticky and distinct so that they learn language and topic in a few iterations.
_INITIAL_SELF_TRANSITION_PROB = 0.98


@dataclass(frozen=True)
class StateParameters:
    """Model parameters whose size is independent of the corpus.

    For each suffix class of rare words, stores the training token count (``class_tokens``), distinct word count
    (``class_types``) and expected emission count per state (``class_expected``). ``totals`` sums each state's
    smoothed expected emission counts over all words and classes.
    """

    start: np.ndarray
    transition: np.ndarray
    class_tokens: np.ndarray
    class_types: np.ndarray
    class_expected: np.ndarray
    totals: np.ndarray
    n_tokens: int
    n_types: int

    @property
    def record(self) -> np.dtype:
        """The structured dtype of the per-word records sent to tasks."""
        return np.dtype(
            [("symbol", "<i8"), ("count", "<i8"), ("expected", "<f4", self.start.shape)]
        )

    def look_up(self, words: pa.Array, vocab: pa.Table) -> np.ndarray:
        """Look up word records in a subset of ``LanguageModel.words``. Words with no symbol use their suffix class."""
        # The last record is the default for out-of-vocabulary words.
        lookup = np.zeros(len(vocab) + 1, self.record)
        frequent_indices = np.flatnonzero(vocab["symbol"].is_valid())
        lookup["count"][:-1], lookup["symbol"][frequent_indices] = (
            vocab["count"],
            vocab["symbol"].drop_null(),
        )
        lookup["expected"][frequent_indices] = (
            pc.list_flatten(vocab["expected"]).to_numpy().reshape(-1, len(self.start))
        )
        records = lookup[
            pc.index_in(words, value_set=vocab["word"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        ]
        is_rare = records["symbol"] < CLASSES
        records["symbol"][is_rare] = get_suffix_classes(words.filter(is_rare))
        return records

    def restricted_to(
        self, records: np.ndarray
    ) -> tuple[HiddenMarkovModel, np.ndarray]:
        """Return an HMM limited to the suffix classes and the given word records, and each word's symbol in it."""
        is_frequent = records["symbol"] >= CLASSES
        emission = (
            np.vstack([self.class_expected, records["expected"][is_frequent]])
            + SMOOTHING
        ) / self.totals
        symbols = np.where(
            is_frequent, CLASSES - 1 + np.cumsum(is_frequent), records["symbol"]
        ).astype(np.uint32)
        return HiddenMarkovModel(self.start, self.transition, emission), symbols


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``words`` holds the ``count`` of every training ``word``. Frequent words, which the states emit directly, also
    have a ``symbol`` and per-state ``expected`` emission counts.
    """

    states: StateParameters
    words: DataFrame


def train_language_model(
    docs: DataFrame,
    *,
    states: int = 8,
    iterations: int = 3,
    min_count: int = 4,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> LanguageModel:
    """Count the tokens in the ``text`` column of ``docs`` and run ``iterations`` Baum-Welch passes over the corpus.

    Every token that occurs at least ``min_count`` times gets its own emissions, with no cap on vocabulary size.
    Each task processes ``block_bytes`` of text at a time, which affects the model only through rounding. Null text
    is treated as empty and duplicate rows are counted each time. Empty input yields an empty vocabulary.
    """
    if states < 1:
        raise ValueError("states must be positive")
    spark = docs.sparkSession
    output_dir = new_folder(spark, "language-model")
    with scratch_scope(spark), discarding_shuffles(spark):
        texts = docs.select(lit(None).cast("long").alias("doc_id"), text_or_empty())
        blocks = WordBlocks.of(texts, _tokenize, block_bytes)
        word_counts = materialize(blocks.counts())
        rare_words = word_counts.filter(col("count") < min_count)
        model = _initialize_model(
            word_counts.filter(col("count") >= min_count), rare_words, states, seed
        )
        for _ in range(iterations):
            model = _run_baum_welch_pass(blocks, model)
        return replace(
            model,
            words=write_table(
                model.words.unionByName(rare_words, allowMissingColumns=True),
                output_dir,
            ),
        )


def score_documents(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    ``score`` is the exact log10 probability of the full ``text`` under the model, treating all unseen words of a
    suffix class as one event. ``base_score`` sums ``log10((c + 0.1) / (N + 0.1 * (V + 1)))`` over the tokens, where
    ``c`` is the token's training count, ``N`` is the total number of training tokens and ``V`` is the vocabulary
    size. A token is known if ``c`` is positive.

    Null or empty text is scored as just the end token, and scaling prevents underflow at any text length. Duplicate
    rows and rows with a null ``doc_id`` are scored normally. Empty input returns no rows.
    """
    states = model.states

    def score_block(doc_ids: pa.ChunkedArray, texts: TokenizedTexts) -> pa.Table:
        hmm, symbols = states.restricted_to(texts.vocabulary)
        smoothed_counts = texts.vocabulary["count"] + SMOOTHING
        class_totals = states.class_tokens + SMOOTHING * (states.class_types + 1)
        within_class_probs = np.where(
            symbols < CLASSES,
            smoothed_counts / class_totals.take(symbols, mode="clip"),
            1,
        )
        columns = {
            "doc_id": doc_ids,
            "n_tokens": texts.lengths,
            "n_known": texts.totals(texts.vocabulary["count"] > 0),
            "train_tokens": np.full(len(doc_ids), states.n_tokens),
            "base_score": texts.totals(
                np.log10(
                    smoothed_counts
                    / (states.n_tokens + SMOOTHING * (states.n_types + 1))
                )
            ),
            "score": hmm.log10_likelihoods(symbols[texts.ids], texts.offsets)
            + texts.totals(np.log10(within_class_probs)),
        }
        return pa.table(columns)

    blocks = WordBlocks.of(
        docs.select(col("doc_id").cast("long"), text_or_empty()), _tokenize, block_bytes
    )
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.map_with(
        model.words, states.look_up, states.record, score_block, schema
    )


def get_suffix_classes(words: pa.Array) -> np.ndarray:
    """Hash each word's suffix to the class used when the word is rare."""
    suffixes = (
        pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH)
        .cast(pa.binary())
        .dictionary_encode()
    )
    return (
        np.fromiter(map(zlib.crc32, as_numpy(suffixes.dictionary)), np.int64)[
            suffixes.indices.to_numpy()
        ]
        % CLASSES
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    vocabulary, ids, offsets = split_words(pc.ascii_lower(texts))
    vocab_with_end = pa.concat_arrays(
        [vocabulary.cast(pa.string()), pa.array([END_TOKEN])]
    )
    return TokenizedTexts(
        vocab_with_end,
        np.insert(ids, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def _initialize_model(
    frequent_words: DataFrame, rare_words: DataFrame, n_states: int, seed: int
) -> LanguageModel:
    """Initialize a model in which each state's emissions are a random perturbation of the unigram distribution."""
    suffix_class = crc32(right("word", lit(_SUFFIX_LENGTH)).cast("binary")) % CLASSES
    class_tokens = np.zeros(CLASSES, np.int64)
    class_types = np.zeros(CLASSES, np.int64)
    for class_id, n_tokens, n_types in (
        rare_words.groupBy(suffix_class).agg(F.sum("count"), count("*")).collect()
    ):
        class_tokens[class_id], class_types[class_id] = n_tokens, n_types
    class_expected = class_tokens[:, None] * np.random.RandomState(seed).exponential(
        1 / n_states, (CLASSES, n_states)
    )

    weights = (
        -log1p(-uniform("word", lit(state), lit(seed))) / n_states
        for state in range(n_states)
    )
    expected = array(
        *(rint(col("count") * weight / COUNT_UNIT) * COUNT_UNIT for weight in weights)
    )
    # The generated IDs are stable because they are materialized and read back from storage.
    symbol = CLASSES + monotonically_increasing_id()
    words = materialize(
        frequent_words.withColumns(
            {"symbol": symbol, "expected": expected.cast("array<float>")}
        )
    )
    n_tokens, n_types = words.agg(zeroifnull(F.sum("count")), count("*")).first()

    states = StateParameters(
        start=np.full(n_states, 1 / n_states),
        transition=_INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states,
        class_tokens=class_tokens,
        class_types=class_types,
        class_expected=class_expected,
        totals=_compute_state_totals(class_expected, words),
        n_tokens=n_tokens + int(class_tokens.sum()),
        n_types=n_types + int(class_types.sum()),
    )
    return LanguageModel(states, words)


def _run_baum_welch_pass(blocks: WordBlocks, model: LanguageModel) -> LanguageModel:
    """Re-estimate the model from all blocks' expected counts. Only counts for ``StateParameters`` are collected."""
    states, n_shards = model.states, blocks.n_shards
    # Start and transition counts use negative keys, below the symbol IDs.
    fixed_keys = np.arange(-1 - len(states.start), CLASSES)

    def compute_counts(_: pa.ChunkedArray, texts: TokenizedTexts) -> pa.Table:
        (hmm, symbols), keys = (
            states.restricted_to(texts.vocabulary),
            texts.vocabulary["symbol"],
        )
        counts = hmm.expected_counts(symbols[texts.ids], texts.offsets, COUNT_UNIT)
        return encode_partial_sums(
            np.append(fixed_keys, keys[keys >= CLASSES]), counts, n_shards
        )

    partial_counts = blocks.map_with(
        model.words, states.look_up, states.record, compute_counts, PARTIAL_SUMS_SCHEMA
    )
    total_counts = materialize(
        blocks.sum_by_key(partial_counts, len(states.start)).toDF("symbol", "expected")
    )
    words = materialize(model.words.drop("expected").join(total_counts, "symbol"))

    fixed_counts = np.zeros((len(fixed_keys), len(states.start)))
    for key, expected in total_counts.filter(col("symbol") < CLASSES).collect():
        fixed_counts[key - fixed_keys[0]] = expected
    state_probs = fixed_counts[:-CLASSES] + SMOOTHING
    class_expected = fixed_counts[-CLASSES:]
    state_probs /= state_probs.sum(axis=1, keepdims=True)
    totals = _compute_state_totals(class_expected, words)
    states = replace(
        states,
        start=state_probs[0],
        transition=state_probs[1:],
        class_expected=class_expected,
        totals=totals,
    )
    return LanguageModel(states, words)


def _compute_state_totals(class_expected: np.ndarray, words: DataFrame) -> np.ndarray:
    sums = (
        zeroifnull(F.sum(col("expected")[state] + SMOOTHING))
        for state in range(class_expected.shape[1])
    )
    return np.array(words.agg(*sums).first()) + (class_expected + SMOOTHING).sum(axis=0)
