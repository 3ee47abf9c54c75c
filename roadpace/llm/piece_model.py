"""SentencePiece wrapper that exposes text normalization and word segmentation as separate steps."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from roadpace.llm.batches import to_binary_array, flatten_bytes
from roadpace.llm.token_ids import ID_TYPE, pack_token_ids

# SentencePiece's whitespace marker, which replaces spaces and is prepended to each text.
MARKER = "▁"
# Appending these protobuf fields to a serialized model disables its normalizer: no character map,
# no leading marker and no whitespace removal.
_NO_NORMALISER = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"
_CHUNKS_PER_CALL = 16_384


def read_piece_model(path: str) -> bytes:
    """Read a serialized model and validate that none of its pieces crosses a word boundary."""
    model_proto = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)
    for piece in processor.id_to_piece(list(range(processor.vocab_size()))):
        if MARKER in piece.lstrip(MARKER):
            raise ValueError(
                f"the piece {piece!r} of {path} crosses a white space marker"
            )
    return model_proto


class PieceModel:
    """Per-task SentencePiece model. A *chunk* is a word with its leading whitespace markers."""

    def __init__(self, model_proto: bytes):
        self._processor = SentencePieceProcessor(model_proto=model_proto)
        self._verbatim = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALISER
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split the texts, returning the chunks and each text's offsets into them."""
        normalized = [self._processor.normalize(text) for text in texts.to_pylist()]
        data, text_offsets = flatten_bytes(pa.array(normalized, pa.string()))
        first_byte, second_byte, third_byte = MARKER.encode()
        markers = np.flatnonzero(data == first_byte)
        markers = markers[
            (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[markers] = True
        is_boundary[markers + len(MARKER.encode())] = False
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, offsets).view(pa.string()), np.searchsorted(
            offsets, text_offsets
        )

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk as a blob of packed token ids."""
        encoded = [pack_token_ids([])]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = (
                chunks.slice(start, _CHUNKS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded.append(pack_token_ids(self._verbatim.encode(batch, num_threads=1)))
        return pa.concat_arrays(encoded)

    def framed(self, ids: pa.Array) -> pa.Array:
        """Prepend the BOS id and append the EOS id to each blob."""
        bos, eos = pack_token_ids(
            [[self._processor.bos_id()], [self._processor.eos_id()]]
        )
        return pc.binary_join_element_wise(bos, ids, eos, b"")

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each blob of token ids to text."""
        id_lists = (np.frombuffer(blob.as_buffer(), ID_TYPE).tolist() for blob in ids)
        return pa.array(
            [self._processor.decode(x) if x else "" for x in id_lists], pa.string()
        )
