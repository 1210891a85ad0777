"""Weighted MinHash fingerprints via consistent weighted sampling (Ioffe, 2010), using only built-in Spark functions.

For each sample, a term of weight S draws r and c from Gamma(2, 1) and a uniform beta. All draws are derived from
hashes, so they are consistent across documents. With t = floor(ln S / r + beta), the term that minimizes
a = c / exp(r (t - beta + 1)) is selected, and (term, t) is the sample. The probability that two documents share a
sample equals their generalized Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights.

Logarithms dominate the cost, so the draws are reformulated to use fewer. From four uniforms, r = -ln(u1 u2) and
c = -ln(u3 u4); beta = -ln(u1) / r is then uniform and independent of r. This gives t = floor(ln(S / u1) / r), which is
0 if S u2 < 1, and a = c u2 (u1 u2)^t.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import evaluate_once, sanitize_text

# Number of hex digits kept from each sample's hash; distinct samples collide with probability 1/65,536.
SAMPLE_DIGITS = 4
# The minimum a times the document's total weight is exponentially distributed and exceeds this once in 26 billion
# samples, which is below the resolution of the 32-bit uniforms. Draws whose lower bound exceeds it are pruned.
PRUNING_CUTOFF = 24


def fingerprints(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = 64,
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ``keys`` and ``fingerprint``, a hex string that depends only on the text.

    Terms are the lowercased, whitespace-delimited words of the full text, weighted by term frequency. Null and blank
    texts have the single term "". Keys may be null. Rows are deduplicated on keys and text, and other columns are
    ignored. Terms are counted within each row, so only the minimum draw for each sample is shuffled.
    """
    aliases = [f"key_{index}" for index in range(len(keys))]
    texts = documents.select(
        *[F.col(key).alias(alias) for key, alias in zip(keys, aliases)],
        sanitize_text(text_col).alias("text"),
    )
    # Hash in a separate projection; in the same select as the generator, it would be recomputed for every term.
    texts = texts.withColumn("content", F.xxhash64("text"))
    terms = texts.select(
        *aliases, "content", F.inline_outer(_weighted_terms(F.col("text")))
    )
    draws = terms.withColumn(
        "sample", F.explode(F.sequence(F.lit(0), F.lit(samples - 1)))
    )
    is_candidate, packed_draw = _sample_term(
        F.col("term"), F.col("weight"), F.col("total"), F.col("sample")
    )
    min_draws = (
        draws.filter(is_candidate)
        .groupBy(*aliases, "content", "sample")
        .agg(F.min(packed_draw).alias("ticket"))
    )

    draws_by_sample = F.map_from_entries(F.collect_list(F.struct("sample", "ticket")))
    signatures = min_draws.groupBy(*aliases, "content").agg(
        draws_by_sample.alias("tickets")
    )
    hex_samples = evaluate_once(
        F.col("tickets"),
        lambda draw_map: F.transform(
            F.sequence(F.lit(0), F.lit(samples - 1)),
            lambda index: F.lpad(
                F.hex(F.coalesce(draw_map[index], F.lit(0)) % 16**SAMPLE_DIGITS),
                SAMPLE_DIGITS,
                "0",
            ),
        ),
    )
    key_cols = [F.col(alias).alias(key) for key, alias in zip(keys, aliases)]
    return signatures.select(
        *key_cols, F.lower(F.array_join(hex_samples, "")).alias("fingerprint")
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate generalized Jaccard similarity as the fraction of matching samples in two fingerprints."""
    samples = [
        F.regexp_extract_all(fingerprint, F.lit("." * SAMPLE_DIGITS), 0)
        for fingerprint in (left, right)
    ]
    matches = F.zip_with(*samples, lambda x, y: x == y)
    return evaluate_once(
        matches,
        lambda flags: F.array_size(F.array_remove(flags, False)) / F.array_size(flags),
    )


def _weighted_terms(text: Column) -> Column:
    """Return a struct per distinct word: its hash (``term``), its count (``weight``) and the ``total`` word count."""
    words = F.array_remove(F.split(F.lower(text), r"(?U)\s+"), "")
    words = evaluate_once(
        words,
        lambda tokens: F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(""))),
    )

    def run_length_encode(hashes: Column) -> Column:
        positions = F.sequence(F.lit(1), F.size(hashes))
        run_ends = F.filter(
            positions,
            lambda end: ~F.get(hashes, end - 1).eqNullSafe(F.get(hashes, end)),
        )

        def encode_run(end: Column, previous_end: Column) -> Column:
            weight = end - F.coalesce(previous_end, F.lit(0))
            return F.struct(
                F.get(hashes, end - 1).alias("term"),
                weight.alias("weight"),
                F.size(hashes).alias("total"),
            )

        return evaluate_once(
            run_ends,
            lambda ends: F.transform(
                ends, lambda end, i: encode_run(end, F.get(ends, i - 1))
            ),
        )

    return evaluate_once(
        F.sort_array(F.transform(words, lambda word: F.xxhash64(word))),
        run_length_encode,
    )


def _sample_term(
    term: Column, weight: Column, total_weight: Column, sample_index: Column
) -> tuple[Column, Column]:
    """Return whether a term survives pruning, and a long packing ``a`` (high bits) and the sample hash (low bits)."""
    seed = term.bitwiseXOR(sample_index)
    u1, u2 = _uniform_pair(seed)
    u3, u4 = _uniform_pair(F.bitwise_not(seed))
    r, c = -F.log(u1 * u2), -F.log(u3 * u4)
    t_is_zero = weight * u2 < 1
    t = F.when(t_is_zero, 0).otherwise(F.floor(F.log(weight / u1) / r))
    a = c * u2 * F.pow(u1 * u2, t)

    lower_bound = (1 - u3 * u4) * F.when(t_is_zero, u2).otherwise(u1 * u2 / weight)
    sort_key = (
        F.least(a * total_weight, F.lit(PRUNING_CUTOFF)) * (2**58 / 16**SAMPLE_DIGITS)
    ).cast("long")
    packed = F.shiftleft(sort_key, 4 * SAMPLE_DIGITS).bitwiseOR(
        F.xxhash64(term, t).bitwiseAND(16**SAMPLE_DIGITS - 1)
    )
    return lower_bound * total_weight < PRUNING_CUTOFF, packed


def _uniform_pair(seed: Column) -> list[Column]:
    """Derive two uniform values in the open interval (0, 1) from a seed."""
    bits = F.xxhash64(seed)
    return [
        (half + 0.5) * 2.0**-32
        for half in (F.shiftrightunsigned(bits, 32), bits.bitwiseAND(2**32 - 1))
    ]
