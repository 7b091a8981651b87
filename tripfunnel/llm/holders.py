"""Find the owner (smallest row id) of each key, for rows with hundreds of hashed keys each.

Rows are hash-partitioned into blocks and keys into shards, both of bounded size. Each block
deduplicates its keys before the shuffle, so a hot key found in a third of the corpus reaches its
shard only once per block. A shard responds only for keys that occur in multiple blocks. Keys are
shuffled as arrays rather than as one row per key.
"""

from collections.abc import Callable
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripfunnel.llm.arrays import (
    list_array,
    mix64,
    lengths_to_parent_indices,
    find_runs,
)
from tripfunnel.llm.tables import hash_bucket, estimate_group_count

BLOCK_BYTES = 1 << 23
BLOCK_KEYS = 1 << 19
SHARD_KEYS = 1 << 20

_SHORT_KEY_BITS = 32


class BlockKeys(Protocol):
    """A block's unsigned 64-bit ``keys``, with the index of each key's source row in ``rows``."""

    keys: np.ndarray
    rows: np.ndarray


class KeyOwners(NamedTuple):
    """For each key, the smallest id that contains it and whether other ids may also contain it."""

    first: np.ndarray
    shared: np.ndarray


Keys = TypeVar("Keys", bound=BlockKeys)


def apply_with_key_owners(
    rows: DataFrame,
    extract_keys: Callable[[pa.Table], Keys],
    func: Callable[[pa.Table, Keys, KeyOwners], pa.Table],
    result_schema: str,
    n_bytes: int,
    n_keys: float,
    short_keys: bool = False,
) -> DataFrame:
    """Call ``func`` on each block of ``rows`` with the block's keys and their global owners.

    ``rows`` must have a bigint ``id`` column. ``n_bytes`` and ``n_keys`` are estimates of its total
    size and key count.

    With ``short_keys``, keys are hashed to 32 bits within each shard, which halves their shuffle
    size. About one key in 4,000 then collides with another, so ``func`` must tolerate collisions.
    """
    spark = rows.sparkSession
    n_blocks = max(
        estimate_group_count(spark, n_bytes, BLOCK_BYTES),
        estimate_group_count(spark, n_keys, BLOCK_KEYS),
    )
    n_shards = estimate_group_count(spark, n_keys, SHARD_KEYS)

    def find_block_owners(
        block: pa.Table, block_keys: Keys
    ) -> tuple[np.ndarray, KeyOwners, np.ndarray]:
        keys = _shortened(block_keys.keys, n_shards) if short_keys else block_keys.keys
        return _find_local_owners(
            keys.view(np.int64), block["id"].to_numpy()[block_keys.rows]
        )

    def build_requests(block: pa.Table) -> pa.Table:
        keys, owners, _ = find_block_owners(block, extract_keys(block))
        if short_keys:
            shards = keys >> _SHORT_KEY_BITS
            keys = keys.astype(np.int32)
        else:
            shards = (keys.view(np.uint64) % n_shards).view(np.int64)
        messages = _build_messages("shard", shards, keys, owners.first)
        return messages.append_column(
            "sender", pa.repeat(block["block"][0], len(messages))
        )

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        block_keys = extract_keys(block)
        keys, owners, inverse = find_block_owners(block, block_keys)
        shared_indices = keys.searchsorted(
            pc.list_flatten(responses["keys"]).to_numpy()
        )
        owners.first[shared_indices] = pc.list_flatten(responses["firsts"]).to_numpy()
        owners.shared[shared_indices] = True
        return func(
            block, block_keys, KeyOwners(owners.first[inverse], owners.shared[inverse])
        )

    payload_ddl = "keys array<bigint>, firsts array<bigint>"
    request_payload_ddl = (
        "keys array<int>, firsts array<bigint>" if short_keys else payload_ddl
    )
    blocks = rows.withColumn("block", hash_bucket(n_blocks, *rows.columns)).groupBy(
        "block"
    )
    requests = blocks.applyInArrow(
        build_requests, f"shard bigint, {request_payload_ddl}, sender bigint"
    )
    responses = requests.groupBy("shard").applyInArrow(
        _resolve_owners, f"receiver bigint, {payload_ddl}"
    )
    return blocks.cogroup(responses.groupBy("receiver")).applyInArrow(
        process_block, result_schema
    )


def _shortened(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Pack each key's shard number into the high bits and its 32-bit hash into the low bits."""
    hashes = mix64(keys)
    return (hashes >> _SHORT_KEY_BITS) % n_shards << _SHORT_KEY_BITS | hashes.astype(
        np.uint32
    )


def _find_local_owners(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, KeyOwners, np.ndarray]:
    """Return a block's sorted distinct keys, their owners in the block, and the inverse indices."""
    order = keys.argsort()
    starts, lengths = find_runs(keys[order])
    ids = ids[order]
    min_ids = np.minimum.reduceat(ids, starts)
    max_ids = np.maximum.reduceat(ids, starts)
    inverse = np.empty_like(order)
    inverse[order] = lengths_to_parent_indices(lengths)
    return keys[order[starts]], KeyOwners(min_ids, min_ids != max_ids), inverse


def _resolve_owners(requests: pa.Table) -> pa.Table:
    keys = pc.list_flatten(requests["keys"]).to_numpy()
    if keys.dtype == np.int32:
        keys = (
            keys.view(np.uint32).astype(np.int64)
            | requests["shard"][0].as_py() << _SHORT_KEY_BITS
        )
    order = keys.argsort()
    _, lengths = find_runs(keys[order])
    order = order[np.repeat(lengths > 1, lengths)]
    starts, lengths = find_runs(keys[order])
    firsts = np.minimum.reduceat(
        pc.list_flatten(requests["firsts"]).to_numpy()[order], starts
    )
    senders = np.repeat(
        requests["sender"].to_numpy(), pc.list_value_length(requests["keys"])
    )
    return _build_messages(
        "receiver", senders[order], keys[order], np.repeat(firsts, lengths)
    )


def _build_messages(
    name: str, destinations: np.ndarray, keys: np.ndarray, firsts: np.ndarray
) -> pa.Table:
    """Build one row per destination, with arrays of its keys and their owner ids."""
    sort_keys = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = sort_keys.argsort(kind="stable")
    starts, lengths = find_runs(sort_keys[order])
    payload = {
        "keys": list_array(lengths, keys[order]),
        "firsts": list_array(lengths, firsts[order]),
    }
    return pa.table({name: destinations[order[starts]], **payload})
