"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor-points algorithm.

The anchors are the 2^26 codewords of the Hamming code of length 31. It is a perfect covering code of radius 1: every
31-bit word is within one bit of exactly one anchor, its home anchor. Replicating a word to every anchor within the
covering radius plus a threshold sends it to the home anchor of every word within that threshold (Afrati et al.,
"Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", ICDT 2014).

The code is applied to each half of a fingerprint, with the threshold split between the halves. Fingerprints 4 bits
apart differ by at most 2 in the low half or at most 1 in the high half. This needs about 170 anchors per fingerprint,
compared with about 67,000 for the full threshold on the full fingerprint.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.components import contract_local_edges
from tallyhouse.llm.work import stored
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.operators.running import with_row_numbers

CODE_BITS = 31
COVERING_RADIUS = 1
MAX_DISTANCE = 7
RESIDENTS_PER_BLOCK = 256
_COMPARISONS_PER_BATCH = 2**19


@stored
def near_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``node``, ``parent``) with the same connectivity as all distinct pairs within ``max_distance``.

    To limit skew, fingerprints that share a home anchor (``residents``) are split into blocks, and hot anchors are
    salted on the probe side. Each task reduces its matches to a spanning forest, so a dense cluster never emits all
    of its pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE} bits.")
    thresholds = [
        threshold
        for threshold in (max_distance // 2, (max_distance - 1) // 2)
        if threshold >= 0
    ]
    halves = _split_fingerprints(fingerprints, len(thresholds))

    numbered = with_row_numbers(
        halves.selectExpr("home AS anchor", "fingerprint"),
        ["anchor"],
        ["fingerprint"],
        "number",
    )
    block = F.ceil(F.col("number") / RESIDENTS_PER_BLOCK)
    anchor_blocks = numbered.groupBy("anchor", block).agg(
        F.collect_list("fingerprint").alias("residents")
    )

    # Safe to broadcast: one row per half and syndrome, regardless of the input size.
    routing_table = fingerprints.sparkSession.createDataFrame(
        _build_routing_table(thresholds)
    )
    probes = (
        halves.join(F.broadcast(routing_table), ["half", "syndrome"])
        .select("fingerprint", "word", "home", F.explode("flips").alias("flip"))
        .withColumn("anchor", F.col("word").bitwiseXOR(F.col("flip")))
        # A pair would otherwise be compared at both home anchors; keep only the higher one.
        .filter("anchor >= home")
        .select("anchor", "fingerprint")
    )
    candidates = salted_lookup_join(
        probes, anchor_blocks, ["anchor"], "inner", "fingerprint"
    ).select("fingerprint", "residents")
    return candidates.mapInArrow(
        partial(_compare, max_distance), "node long, parent long"
    )


def get_anchor_flip_masks(max_flips: int) -> list[list[int]]:
    """Return, per syndrome, the masks of at most ``max_flips`` bits that map a word with that syndrome to an anchor."""
    masks: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(max_flips + 1):
        for bits in combinations(range(CODE_BITS), weight):
            masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return masks


def _build_routing_table(thresholds: list[int]) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {"half": half, "syndrome": syndrome, "flips": masks}
            for half, threshold in enumerate(thresholds)
            for syndrome, masks in enumerate(
                get_anchor_flip_masks(COVERING_RADIUS + threshold)
            )
        ]
    )


def _split_fingerprints(fingerprints: DataFrame, count: int) -> DataFrame:
    """Return a row per half with its 31-bit ``word`` (prefixed with the half's index), ``syndrome`` and ``home``."""
    word_expr = f"shiftright(fingerprint, 32 * half) & {2**CODE_BITS - 1}L | shiftleft(bigint(half), {CODE_BITS})"
    return (
        fingerprints.withColumn("half", F.explode(F.lit(list(range(count)))))
        .withColumn("word", F.expr(word_expr))
        .withColumn("syndrome", _compute_syndrome(F.col("word")))
        .withColumn("home", F.expr("word ^ shiftright(shiftleft(1L, syndrome), 1)"))
    )


def _compute_syndrome(word: Column) -> Column:
    """XOR the 1-based positions of the set bits: 0 for an anchor, otherwise the bit to flip to get the home anchor."""
    parity_masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> row & 1)
        for row in range(5)
    ]
    return sum(
        (F.bit_count(word.bitwiseAND(mask)) % 2) * 2**row
        for row, mask in enumerate(parity_masks)
    )


def _compare(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_sizes = pc.list_value_length(batch["residents"]).to_numpy()
        for chunk in arrays.slice_by_size(block_sizes, _COMPARISONS_PER_BATCH):
            probes = np.repeat(
                batch["fingerprint"][chunk].to_numpy(), block_sizes[chunk]
            )
            candidates = batch["residents"][chunk].flatten().to_numpy()
            is_match = (
                np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
            )
            yield pa.record_batch(
                list(contract_local_edges(probes[is_match], candidates[is_match])),
                names=["node", "parent"],
            )
