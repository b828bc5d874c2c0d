"""Distinguish random strings from ordinary identifiers using two character-level Markov chains."""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    ceil,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from lotledger.llm.corpus import in_sample, text_or_empty
from lotledger.llm.expressions import constant_array, let

# Regex character class covering identifiers and hex, base32 and base64 strings.
TOKEN_CHARACTERS = "A-Za-z0-9+/_-"

# The Markov states are the code points from "+" to "z", which cover all of TOKEN_CHARACTERS.
_FIRST_STATE = ord("+")
_STATES = ord("z") - _FIRST_STATE + 1

# Uniform smoothing weight for both chains. It caps the evidence from a single unusual character.
_JUMP_PROBABILITY = 0.05

# Matches standalone prose words, excluding runs of letters inside a key or encoded blob.
_PLAIN_WORD_PATTERN = (
    rf"(?<![={TOKEN_CHARACTERS}])[A-Za-z][a-z]{{1,39}}(?![={TOKEN_CHARACTERS}])"
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each character bigram, in nats.

    A string is classified as random if its ratios sum to at least ``min_evidence`` and average at
    least ``min_evidence_per_pair``. Each distinct bigram counts once, so separator lines and padding
    don't inflate the score.
    """

    log_ratios: tuple[float, ...]
    min_evidence: float = 10.0
    min_evidence_per_pair: float = 0.4

    def is_random(self, token: Column) -> Column:
        """Check whether a string of ``TOKEN_CHARACTERS`` meets the log-likelihood ratio thresholds."""

        def meets_threshold(bigrams: Column, ratios: Column) -> Column:
            evidence = aggregate(
                bigrams, lit(0.0), lambda acc, bigram: acc + ratios[bigram]
            )
            scaled_threshold = size(bigrams) * self.min_evidence_per_pair
            return evidence >= greatest(lit(self.min_evidence), scaled_threshold)

        bigrams = array_distinct(_transitions(token)).alias("pairs")
        ratios = constant_array(self.log_ratios, "double").alias("ratios")
        return let(
            struct(bigrams, ratios),
            lambda args: meets_threshold(args["pairs"], args["ratios"]),
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on ``sample`` strings labelled by ``is_random``.

    Characters outside ``TOKEN_CHARACTERS`` act as delimiters, and rows with nulls are ignored.
    If either label has no training data, the model classifies every string as non-random.
    """
    tokens = regexp_extract_all("sample", lit(f"[{TOKEN_CHARACTERS}]{{2,}}"), 0)
    transition_counts = (
        samples.filter(col("is_random").isNotNull())
        .select("is_random", explode(tokens).alias("token"))
        .select("is_random", explode(_transitions(col("token"))).alias("transition"))
        .groupBy("is_random", "transition")
        .count()
    )
    counts = {label: [0] * _STATES**2 for label in (True, False)}
    for is_random, transition, count in transition_counts.collect():
        counts[is_random][transition] = count
    if not all(map(any, counts.values())):
        return RandomnessModel((0.0,) * _STATES**2)

    probabilities = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            round(log(p_random / p_ordinary), 2)
            for p_random, p_ordinary in probabilities
        )
    )


def generate_training_samples(
    docs: DataFrame, num_docs: int = 1000, pairs_per_doc: int = 40
) -> DataFrame:
    """Generate labelled synthetic identifiers and encoded hashes from an unlabelled corpus.

    About ``num_docs`` documents are sampled by a hash of ``doc_id``. Each contributes up to
    ``pairs_per_doc`` evenly spaced pairs of adjacent words. Each pair is formatted in a common
    identifier style (non-random), and its SHA-256 digest in a common key encoding (random).
    """
    sampled_docs = docs.filter(in_sample(num_docs / max(docs.count(), 1)))
    words = regexp_extract_all(text_or_empty(), lit(_PLAIN_WORD_PATTERN), 0)
    stride = ceil(size("words") / pairs_per_doc).cast("int")
    positions = when(size("words") > 1, sequence(lit(1), size("words") - 1, stride))
    pairs = sampled_docs.select(words.alias("words")).select(
        explode(transform(positions, lambda pos: F.slice("words", pos, 2))).alias(
            "pair"
        )
    )
    first, second = col("pair")[0], col("pair")[1]
    number = pmod(xxhash64(first), lit(10**6)).cast("string")
    identifiers = [
        first,
        concat(first, second),
        concat(lower(first), initcap(second)),
        concat_ws("_", first, second),
        upper(concat_ws("_", first, second)),
        concat_ws("-", first, second, number, reverse(number)),
        concat_ws("/", first, initcap(second), number, second),
        concat_ws("_", first, number),
    ]
    digest = sha2(concat_ws(" ", "pair"), 256)
    base64 = F.base64(unhex(digest))
    base36 = concat(*(conv(substring(digest, pos, 15), 16, 36) for pos in (1, 16, 31)))
    short_hex = substring(digest, 1, 16)
    keys = [base64, translate(base64, "+/", "-_"), base36, lower(base36), short_hex]
    keys.append(upper(short_hex))

    def choose_sample(variants: list[Column], is_random: bool) -> Column:
        sample = array(*variants)[pmod(F.hash("pair"), lit(len(variants)))]
        return struct(sample.alias("sample"), lit(is_random).alias("is_random"))

    return pairs.select(
        inline(array(choose_sample(identifiers, False), choose_sample(keys, True)))
    )


def _transitions(token: Column) -> Column:
    """Return each character bigram's transition index, using bytes for constant-time indexing."""

    def encode_bigrams(token_bytes: Column) -> Column:
        def get_state(pos: Column) -> Column:
            return F.ascii(substring(token_bytes, pos, 1).cast("string")) - _FIRST_STATE

        placeholders = array_repeat(lit(0), length(token_bytes) - 1)
        return transform(
            placeholders, lambda _, i: get_state(i + 1) * _STATES + get_state(i + 2)
        )

    return let(token.cast("binary"), encode_bigrams)


def _transition_probabilities(counts: list[int]) -> list[float]:
    """Return the smoothed probability of each transition, conditioned on its first character."""
    probabilities = []
    for row_start in range(0, len(counts), _STATES):
        row = counts[row_start : row_start + _STATES]
        total = sum(row) + 1
        probabilities += [
            (1 - _JUMP_PROBABILITY) * (count + 1 / _STATES) / total
            + _JUMP_PROBABILITY / _STATES
            for count in row
        ]
    return probabilities
