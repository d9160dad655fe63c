"""Pack documents into training sequences in id order, with cut points chosen by dynamic programming.

The corpus is sorted into runs of consecutive documents, and each run is packed independently. Cuts are optimal
within a run; each run boundary adds at most one partially filled sequence in more than a thousand.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm import documents
from tickframe.llm.arrays import Lists, rebatch_by_size, local_indices
from tickframe.llm.ordering import group_by_run, range_partition_by_id
from tickframe.llm.tokenizing import ID_TYPE, Encoder, broadcast_encoder

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_SENTENCE_END = re.compile(r"""[.!?]["')\]]*(</w>)?$""")


@dataclass(frozen=True)
class PackingParams:
    """Sequence length and the penalties for splitting a document, measured in padding tokens.

    A sentence may also be split, at every ``stride``-th token, if it is longer than ``length`` or
    ``mid_sentence_penalty``. ``run_bytes`` is the amount of text packed per run.
    """

    length: int = 2048
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 96
    stride: int = 16
    run_bytes: int = 8 << 20

    def __post_init__(self):
        if not 1 <= self.stride <= self.length or self.run_bytes < 1:
            raise ValueError(
                "stride must be between 1 and length, and run_bytes positive"
            )
        if not 0 <= self.sentence_penalty <= self.mid_sentence_penalty:
            raise ValueError(
                "sentence_penalty must be between 0 and mid_sentence_penalty"
            )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    params: PackingParams = PackingParams(),
) -> DataFrame:
    """Return one row per sequence, with unpadded ``token_ids`` (32-bit, little-endian) and their source ``pieces``.

    Concatenated in ``sequence_id`` order, the sequences contain every document followed by ``eos_id``, in ``doc_id``
    order, regardless of input partitioning. Sequence ids have gaps between runs. A sentence ends at a token ending in
    ``.``, ``!`` or ``?``. Null or empty text encodes to just ``eos_id``, and long text spans sequences. Null ids sort
    first, duplicate rows are preserved, and empty input gives empty output. Different texts with the same id are
    ordered deterministically. Cost ties are broken in favour of the later cut, so earlier sequences are fuller.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, eos_id)
    is_sentence_end = _sentence_ends(encoder.value)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id, run_batches in group_by_run(batches, "text"):
            n_packed = 0
            for chunk in rebatch_by_size(run_batches, "text", 2 * params.run_bytes):
                token_ids = encoder.value.encode(chunk["text"])
                positions, penalties = candidate_cuts(
                    token_ids, is_sentence_end, params
                )
                cuts = np.array(
                    min_cost_cuts(positions.tolist(), penalties.tolist(), params.length)
                )
                yield _build_sequence_batch(
                    chunk["doc_id"], token_ids, cuts, (run_id << 32) + n_packed
                )
                n_packed += len(cuts) - 1

    sorted_docs = range_partition_by_id(
        docs.select(documents.doc_id(), documents.text()), "text", params.run_bytes
    )
    return sorted_docs.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per document piece, each with its slice of ``token_ids``."""
    id_bytes = ID_TYPE.itemsize
    piece_tokens = F.substring(
        "token_ids",
        (F.col("offset") * id_bytes + 1).cast("int"),
        (F.col("length") * id_bytes).cast("int"),
    )
    return sequences.select("sequence_id", F.inline("pieces"), "token_ids").withColumn(
        "token_ids", piece_tokens
    )


def candidate_cuts(
    token_ids: Lists, is_sentence_end: np.ndarray, params: PackingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allowed cut positions in ascending order, including both endpoints, and their penalties."""
    boundaries = np.union1d(
        token_ids.offsets, np.flatnonzero(is_sentence_end[token_ids.values]) + 1
    )
    gaps = np.diff(boundaries)
    n_inner_cuts = np.where(
        gaps > min(params.mid_sentence_penalty, params.length),
        (gaps - 1) // params.stride,
        0,
    )
    steps = local_indices(n_inner_cuts + 1)
    positions = np.append(
        np.repeat(boundaries[:-1], n_inner_cuts + 1) + steps * params.stride,
        boundaries[-1],
    )
    penalties = np.append(
        np.where(steps, params.mid_sentence_penalty, params.sentence_penalty), 0
    )
    penalties[np.searchsorted(positions, token_ids.offsets)] = 0
    return positions, penalties


def min_cost_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Choose cuts from the first position to the last, at most ``length`` apart, minimizing padding plus penalties.

    A sequence from cut ``i`` to cut ``j`` costs ``length - positions[j] + positions[i] + penalties[j]``. For any ``j``,
    the best ``i`` is therefore the one in the sliding window with the lowest ``cost[i] + positions[i]``. A monotonic
    queue keeps that minimum at the front.
    """
    queue = deque([(0, positions[0], 0)])
    predecessors = [0] * len(positions)
    for cut in range(1, len(positions)):
        position = positions[cut]
        while queue[0][1] < position - length:
            queue.popleft()
        min_cost, _, predecessors[cut] = queue[0]
        total_cost = min_cost + length + penalties[cut]
        while queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, position, cut))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


def _sentence_ends(encoder: Encoder) -> np.ndarray:
    mask = np.zeros(encoder.n_ids, bool)
    mask[
        [
            token_id
            for token, token_id in encoder.vocabulary().items()
            if _SENTENCE_END.search(token)
        ]
    ] = True
    return mask


def _build_sequence_batch(
    doc_ids: pa.Array, token_ids: Lists, cuts: np.ndarray, first_sequence_id: int
) -> pa.RecordBatch:
    bounds = np.union1d(cuts, token_ids.offsets)
    starts = bounds[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(edges, starts, "right") - 1
        for edges in (token_ids.offsets, cuts)
    )
    pieces = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts - token_ids.offsets[doc_indices],
        "length": np.diff(bounds),
        "doc_tokens": token_ids.sizes[doc_indices],
        "offset": starts - cuts[sequence_indices],
    }
    piece_offsets = pa.array(np.searchsorted(starts, cuts), pa.int32())
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + np.arange(len(cuts) - 1),
            "n_tokens": np.diff(cuts),
            "token_ids": Lists(
                token_ids.values.astype(ID_TYPE), cuts
            ).to_binary_array(),
            "pieces": pa.ListArray.from_arrays(
                piece_offsets, pa.record_batch(pieces).to_struct_array()
            ),
        }
    )
