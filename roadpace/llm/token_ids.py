"""Token ids packed as little-endian uint32 blobs, readable with ``numpy.frombuffer``."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, octet_length

from roadpace.llm.batches import to_binary_array

ID_TYPE = np.dtype("<u4")


def pack_token_ids(id_lists: Sequence[Sequence[int]]) -> pa.Array:
    """Pack each list of token ids into a binary blob."""
    lists = pa.array(id_lists, pa.list_(pa.uint32()))
    return to_binary_array(
        lists.values.to_numpy().astype(ID_TYPE), lists.offsets.to_numpy()
    )


def id_literal(*ids: int) -> Column:
    """Return a binary literal column containing the given token ids."""
    return lit(np.array(ids, ID_TYPE).tobytes())


def id_count(ids_col: str) -> Column:
    """Return the number of token ids in each blob of ``ids_col``."""
    return (octet_length(ids_col) / ID_TYPE.itemsize).cast("bigint")
