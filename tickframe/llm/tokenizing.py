"""Encode batches of text as token ids, using a vocabulary file from the ``tokenizers`` library."""

import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickframe.llm.arrays import Lists, sizes_to_offsets, raw_values
from tickframe.runtime import share

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 750_000
_TEXTS_PER_CALL = 256
_SPACING_PROBE = " One two,  three's\n4\t(five)\r\n\vsix\f. "


class Encoder:
    """Encodes text exactly as the tokenizer does without added special tokens, then appends ``eos_id``.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenation of its words' ids. Each
    worker then keeps a bounded word cache and encodes only cache misses, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, eos_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_id
        self._by_word = self._pieces(_SPACING_PROBE) == sum(
            map(self._pieces, _SPACING_PROBE.split()), []
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self.n_ids = max(eos_id, *self.vocabulary().values()) + 1
        self.narrow_type = np.dtype("<u2") if self.n_ids <= 1 << 16 else ID_TYPE

    def vocabulary(self) -> dict[str, int]:
        return self._tokenizer.get_vocab()

    def encode(self, texts: pa.Array) -> Lists:
        """Encode ``texts``, which must not contain nulls, as token ids of dtype ``narrow_type``."""
        ids = (
            self._encode_words(texts.cast(pa.string()))
            if self._by_word
            else self._encode_whole(texts)
        )
        return Lists(
            np.insert(ids.values, ids.offsets[1:], self._end_id),
            sizes_to_offsets(ids.sizes + 1),
        )

    def _encode_whole(self, texts: pa.Array) -> Lists:
        # Spark already runs a task on every core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        values = [np.empty(0, self.narrow_type)]
        sizes = []
        for batch in itertools.batched(
            texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL
        ):
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            values.append(
                np.fromiter(itertools.chain.from_iterable(ids), self.narrow_type)
            )
            sizes += map(len, ids)
        return Lists(np.concatenate(values), sizes_to_offsets(sizes))

    def _encode_words(self, texts: pa.Array) -> Lists:
        words = pc.ascii_split_whitespace(texts)
        n_cached = len(self._known_words)
        indexed = pa.concat_arrays(
            [self._known_words, words.values]
        ).dictionary_encode()
        new_ids = self._encode_whole(indexed.dictionary[n_cached:]).to_binary_array()
        ids_by_word = pa.concat_arrays([self._known_ids, new_ids])
        # Frequent words tend to appear early, so cache the first words seen and never evict them.
        self._known_words, self._known_ids = (
            indexed.dictionary[:_MAX_CACHED_WORDS],
            ids_by_word[:_MAX_CACHED_WORDS],
        )
        ids = raw_values(ids_by_word.take(indexed.indices[n_cached:]), self.narrow_type)
        return Lists(ids.values, ids.offsets[words.offsets.to_numpy()])

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the strings passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, eos_id: int
) -> Broadcast[Encoder]:
    """Broadcast an encoder, one instance per Python worker. Only the driver needs the vocabulary file."""
    return share(spark, Encoder(Path(tokenizer_path).read_text("utf-8"), eos_id))
