"""Sorted runs of fixed-width byte strings, stored as the rows of a matrix.

Runs are front-coded for the shuffle: each string omits its longest common prefix (LCP) with the
previous one. The same LCP lengths let a loser tree merge runs without comparing known prefixes
again (Ng and Kakehi, 2008; Bingmann, Eberle and Sanders, 2017).
"""

import numpy as np


def argsort_byte_strings(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows lexicographically as byte strings."""
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()
    )


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or 0 for the first row."""
    mismatch = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatch[1:, :-1])
    return mismatch.argmax(axis=1)


def restore_prefixes(strings: np.ndarray, lcp: np.ndarray) -> None:
    """Decode front coding in place by copying each row's first ``lcp`` bytes from earlier rows."""
    rows = np.flatnonzero(lcp)
    column = 0
    while len(rows):
        # Forward-fill: consecutive rows missing this column copy it from the row preceding them.
        is_group_start = np.diff(rows, prepend=-1) > 1
        source_rows = np.maximum.accumulate(np.where(is_group_start, rows - 1, 0))
        strings[rows, column] = strings[source_rows, column]
        column += 1
        rows = rows[lcp[rows] > column]


def merge_sorted_runs(
    strings: np.ndarray, lcp: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the non-empty sorted runs delimited by ``run_offsets``; ``lcp`` is 0 at each run start.

    Returns the row indices in sorted order, and each row's LCP length with the previous one.

    Each tree node stores the loser of its last comparison with an offset-value code: its LCP length
    with the winner, and its first differing byte. A new string is only compared with strings that
    lost to its own predecessor, so the higher code is the smaller string, and the loser's code
    remains valid. Bytes are compared only when codes are equal, and only past the known common
    prefix.
    """
    n_rows, width = strings.shape
    data = strings.tobytes()
    lcp = lcp.astype(np.int64)
    mismatch_bytes = strings[np.arange(n_rows), np.minimum(lcp, width - 1)]
    equal_code, exhausted_code = width << 8, -1
    codes = np.where(lcp < width, lcp << 8 | 255 - mismatch_bytes, equal_code).tolist()
    codes.append(exhausted_code)
    successors = np.arange(1, n_rows + 1)
    successors[run_offsets[1:] - 1] = n_rows

    n_runs = len(run_offsets) - 1
    leaves = range(n_runs, 2 * n_runs)
    run_paths = [
        [leaf >> level for level in range(1, leaf.bit_length())] for leaf in leaves
    ]
    row_paths = [
        run_paths[run]
        for run in np.repeat(np.arange(n_runs), np.diff(run_offsets)).tolist()
    ]

    # Initialize the tree with sentinels that win every comparison; inserting a run evicts one.
    losers = [n_rows] * n_runs
    loser_codes = [equal_code + 1] * n_runs

    def sift_up(row: int, path: list[int]) -> tuple[int, int]:
        code = codes[row]
        for node in path:
            other_code = loser_codes[node]
            if other_code < code:
                continue
            other_row = losers[node]
            if other_code > code:
                losers[node], loser_codes[node] = row, code
                row, code = other_row, other_code
            elif exhausted_code < code < equal_code:
                pos = (code >> 8) + 1
                row_start = row * width
                other_start = other_row * width
                while pos < width and data[row_start + pos] == data[other_start + pos]:
                    pos += 1
                if pos == width:
                    loser_codes[node] = equal_code
                elif data[row_start + pos] < data[other_start + pos]:
                    loser_codes[node] = pos << 8 | 255 - data[other_start + pos]
                else:
                    losers[node], loser_codes[node] = (
                        row,
                        pos << 8 | 255 - data[row_start + pos],
                    )
                    row = other_row
        return row, code

    for first_row, path in zip(run_offsets[:-1].tolist(), run_paths, strict=True):
        row, code = sift_up(first_row, path)
    order = []
    merged_lcp = []
    successors = successors.tolist()
    for _ in range(n_rows):
        order.append(row)
        merged_lcp.append(code >> 8)
        row, code = sift_up(successors[row], row_paths[row])
    return np.array(order, np.int64), np.array(merged_lcp, np.int64)
