"""Byte-level BPE with a backtracking encoder and an offset table decoder."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tallymill.llm.backtracking import BacktrackingEncoder
from tallymill.llm.chunks import Chunker
from tallymill.llm.tasks import (
    as_text,
    build_list_array,
    lengths_to_offsets,
    iter_slices,
    prepare_workers,
    build_struct_array,
)

# Vocabulary files store these bytes as is and map the rest to code points from U+0100 up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BytePairCodec:
    """BPE column functions for the vocabulary at ``path``, which only the driver needs to read.

    The functions are row-wise and need no shuffle, so other columns and duplicate rows have no
    effect, and empty input gives empty output.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(path))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without truncation. Null or empty text gives an empty array.

        Special tokens that appear in the text map to their own ids; none are added automatically.
        """
        return self._column(Vocabulary.encode, as_text(text), "array<int>")

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array gives an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return self._column(Vocabulary.decode, token_ids, "string")

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode in one UDF call, returning a struct of ``token_ids`` and ``decoded``.

        With ``packed``, the ids are serialized as little-endian unsigned 32-bit integers, the
        usual format in training files.
        """

        def encode_and_decode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
            ids = vocabulary.encode(texts)
            return build_struct_array(
                token_ids=_pack(ids) if packed else ids, decoded=vocabulary.decode(ids)
            )

        schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
        return self._column(encode_and_decode, as_text(text), schema)

    def _column(
        self,
        convert: Callable[[Vocabulary, pa.Array], pa.Array],
        column: Column | str,
        schema: str,
    ) -> Column:
        vocabulary = self._vocabulary

        # Output is several times larger than the input text, so yield each slice immediately.
        def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from (
                    convert(vocabulary.value, batch[span])
                    for span in iter_slices(batch)
                )

        return arrow_udf(convert_batches, schema)(column)


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a JSON file in the ``tokenizers`` library format."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_bytes())
        _require_plain_byte_bpe(config, path)
        non_printable = sorted(set(range(256)) - set(_VISIBLE_BYTES))
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        ids = config["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = {token: text.encode() for text, token in self._special.items()}
        for text, token in ids.items():
            if token not in token_bytes:
                token_bytes[token] = text.translate(byte_decoder).encode("latin-1")
        self._spellings = [
            token_bytes.get(token, b"") for token in range(max(token_bytes) + 1)
        ]
        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        )
        self._merges = [
            (ids[left], ids[right], ids[left + right]) for left, right in pairs
        ]
        self._chunker = Chunker(self._special)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Duplicate chunks are encoded only once."""
        chunks = self._chunker.cut(texts)
        distinct = chunks.flatten().dictionary_encode()
        special = pa.array(
            [[token] for token in self._special.values()], pa.list_(pa.int32())
        )
        special_idx = pc.index_in(
            distinct.dictionary, pa.array(list(self._special), pa.string())
        )
        encoded = pa.concat_arrays([special, self._encoder.encode(distinct.dictionary)])
        indices = pc.coalesce(
            special_idx, np.arange(len(special), len(encoded), dtype=np.int32)
        )
        tokens = encoded.take(indices.take(distinct.indices))
        return pa.ListArray.from_arrays(
            tokens.offsets.take(chunks.offsets), tokens.values
        )

    def decode(self, ids: pa.Array) -> pa.StringArray:
        """Decode each array of token ids to text."""
        table = self._offset_table
        tokens = ids.flatten().fill_null(-1).to_numpy()
        idx = np.where((tokens >= 0) & (tokens < len(table)), tokens, len(table) - 1)
        token_bytes = build_list_array(
            ids.value_lengths().fill_null(0).to_numpy(), table.take(idx)
        )
        texts = pc.binary_join(token_bytes, table[-1]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        """The encoder, initialized lazily so that it is built once per Python worker."""
        return BacktrackingEncoder(self._spellings, self._merges)

    @cached_property
    def _offset_table(self) -> pa.BinaryArray:
        """All token bytes in one buffer, indexed by id, plus a final empty entry for unknown ids."""
        offsets = lengths_to_offsets([*map(len, self._spellings), 0]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(self._spellings))]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pack(ids: pa.ListArray) -> pa.BinaryArray:
    rows = np.split(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1])
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _require_plain_byte_bpe(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    violations = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config["normalizer"] or pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        any(map(model.get, options)),
        any(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
    ]
    if any(violations):
        raise ValueError(f"{path} does not describe a plain byte-level BPE tokenizer")
