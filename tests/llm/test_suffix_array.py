import numpy as np
import pytest

from propensio.llm import suffix_array


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_order_and_prefixes(letters):
    r = np.random.default_rng(letters)
    for n in [0, 1, 2, 3, 7, 50, 400]:
        text = r.integers(0, letters, n, dtype=np.uint8)
        text = np.concatenate((text, text[n // 3 :], text[: n // 2]))
        plain = text.tobytes()
        order = suffix_array.suffix_array(text)
        assert order.tolist() == sorted(range(len(plain)), key=lambda i: plain[i:])
        shared = suffix_array.permuted_common_prefixes(text, order, 30)
        for a, b in zip(order[1:], order[:-1]):
            x, y = plain[a : a + 30], plain[b : b + 30]
            assert shared[a] == next((i for i in range(min(len(x), len(y))) if x[i] != y[i]), min(len(x), len(y)))
