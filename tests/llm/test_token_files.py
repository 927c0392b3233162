import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tallyloom.llm.kernels.bit_blocks import pack_bits, unpack_bits
from tests.llm.corpora import documents


def test_pack_bits_produces_expected_layout():
    assert pack_bits(np.array([0b101, 0b011, 0b110]), 3) == bytes([0b10_011_101, 0b1])


@given(
    st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), min_size=1), st.integers(0)
)
def test_bit_packing_round_trips_for_any_width_and_offset(width, values, position):
    ids = np.array(values) % 2**width
    start = position % len(values)
    packed = pack_bits(ids, width)
    assert len(packed) == -(-len(ids) * width // 8)
    byte_offset, bit_offset = divmod(start * width, 8)
    assert (
        unpack_bits(packed[byte_offset:], width, len(ids) - start, bit_offset).tolist()
        == ids[start:].tolist()
    )
