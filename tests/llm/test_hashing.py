"""Hashes of words and other parts of texts."""

import numpy as np
import pyarrow as pa

from tessera.llm.hashing import alphabet, chunks, smallest, words


def _hashes(texts):
    return [words(chunk, alphabet(b" ", fold_case=True)).hashes.tolist() for chunk in chunks(pa.array(texts))]


def test_regular_words_do_not_collide():
    # A Thue-Morse word and its complement, which polynomials modulo a power of two cannot tell apart.
    odd = [bin(i).count("1") % 2 for i in range(1 << 12)]
    word, swapped = ("".join(pair[i] for i in odd) for pair in ("ab", "ba"))
    (found,) = _hashes([f"{word} {swapped} {word}"])
    assert found[0] == found[2] != found[1]


def test_a_word_has_one_hash_wherever_it_stands():
    (found,) = _hashes(["one two  Two", None, "", "two one twoo"])
    assert found[1] == found[2] == found[3] and found[0] == found[4] and len(set(found)) == 3
    assert np.array_equal(_hashes(["two"])[0], found[3:4])


def test_smallest_value_of_every_window():
    random = np.random.default_rng(5)
    rows = [random.integers(0, top, size) for top in (2, 5, 1 << 40) for size in (0, 1, 7, 40, 300)]
    rows += [np.zeros(50), np.arange(50), np.arange(50)[::-1], np.arange(50) % 9, -(np.arange(50) % 9) + 9]
    for values in (row.astype(np.uint64) for row in rows):
        for width in (1, 2, 7, 30):
            want = [at + int(np.argmin(values[at : at + width])) for at in range(len(values) - width + 1)]
            assert smallest(values, width).tolist() == want
