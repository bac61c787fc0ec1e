"""Vectorized CRC-32 over many spans of a byte array, without looping over individual spans or bytes.

A CRC is linear over XOR. A byte's contribution depends only on its value and its distance from the end of the span,
and the initial register's contribution depends only on the span length. Both come from lookup tables, and a single
``bitwise_xor.reduceat`` combines the byte contributions per span. The tables cover one block. Longer spans are split
into blocks from the end, and each block's checksum is then advanced past the blocks that follow it.
"""

import numpy as np

from ballpark.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# The reflected CRC-32 polynomial, and the value used for both the initial register and the final XOR.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)

_BLOCK_BYTES = 64
_SPAN_BATCH_SIZE = 1 << 13


def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the contribution tables for bytes (by distance and value) and for the initial register (by length).

    Both are computed by advancing the register over zero bytes.
    """
    registers = [np.append(np.arange(256, dtype=np.uint32), _ALL_ONES)]
    for _ in range(_BLOCK_BYTES):
        register = registers[-1]
        for _ in range(8):
            register = register >> 1 ^ (register & 1) * _POLYNOMIAL
        registers.append(register)
    table = np.array(registers)
    return np.ascontiguousarray(table[1:, :256]), table[:, 256].copy()


_BY_POSITION, _BY_LENGTH = _build_lookup_tables()


def span_crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute ``zlib.crc32(data[start:end])`` for each span. Spans may overlap and have any non-zero length."""
    lengths = ends - starts
    head_lengths = (lengths - 1) % _BLOCK_BYTES + 1
    checksums = (
        _compute_block_checksums(data, starts + head_lengths, head_lengths)
        ^ _BY_LENGTH[head_lengths]
    )
    long_spans = np.flatnonzero(lengths > _BLOCK_BYTES)
    if len(long_spans):
        checksums[long_spans] = _combine_block_checksums(
            data,
            checksums[long_spans],
            ends[long_spans],
            (lengths[long_spans] - 1) // _BLOCK_BYTES,
        )
    return checksums ^ _ALL_ONES


def _compute_block_checksums(
    data: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the XOR of the byte contributions for each span. Spans must be at most one block long."""
    checksums = np.empty(len(ends), np.uint32)
    for batch_start in range(0, len(ends), _SPAN_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        offsets = lengths_to_offsets(lengths[batch_slice])
        distances = np.repeat(offsets[1:] - 1, lengths[batch_slice]) - np.arange(
            offsets[-1]
        )
        values = data.take(
            np.repeat(ends[batch_slice] - 1, lengths[batch_slice]) - distances
        )
        checksums[batch_slice] = np.bitwise_xor.reduceat(
            _BY_POSITION.take(distances << 8 | values), offsets[:-1]
        )
    return checksums


def _combine_block_checksums(
    data: np.ndarray,
    head_checksums: np.ndarray,
    ends: np.ndarray,
    num_full_blocks: np.ndarray,
) -> np.ndarray:
    """Combine the checksum of each long span's first block with those of the ``num_full_blocks`` that follow it."""
    offsets = lengths_to_offsets(num_full_blocks + 1)
    span_indices = offsets_to_row_indices(offsets)
    blocks_after = offsets[span_indices + 1] - 1 - np.arange(len(span_indices))
    checksums = head_checksums[span_indices]
    is_full = blocks_after < num_full_blocks[span_indices]
    checksums[is_full] = _compute_block_checksums(
        data,
        (ends[span_indices] - _BLOCK_BYTES * blocks_after)[is_full],
        np.full(is_full.sum(), _BLOCK_BYTES),
    )

    # Advancing a register by one block uses the same tables as the block's first four bytes. Composing that map with
    # itself doubles the distance (exponentiation by squaring).
    shift_tables = _BY_POSITION[:-5:-1]
    for bit in range(int(num_full_blocks.max()).bit_length()):
        shift_indices = np.flatnonzero(blocks_after >> bit & 1)
        checksums[shift_indices] = _advance_registers(
            shift_tables, checksums[shift_indices]
        )
        shift_tables = _advance_registers(shift_tables, shift_tables)
    return np.bitwise_xor.reduceat(checksums, offsets[:-1])


def _advance_registers(shift_tables: np.ndarray, registers: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [
            table[registers >> 8 * byte_index & 0xFF]
            for byte_index, table in enumerate(shift_tables)
        ]
    )
