"""Exact token counts without materializing tokens.

Texts are split into short chunks, which a counting transducer processes in parallel before their entry states are
known. Each chunk is summarised as a *state map* from every entry state to the exit state and the number of tokens
emitted. These maps compose associatively, so a parallel prefix scan yields the cumulative count at the end of
every chunk, and one very long text vectorizes as well as many short ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from wardflow.llm.batches import (
    sizes_to_offsets,
    to_code_points,
    get_flat_bytes,
    map_slices,
    whole_text,
)
from wardflow.llm.transducer import (
    END_SYMBOL,
    START_STATE,
    CountingTransducer,
    find_reset_points,
)
from wardflow.llm.vocabulary import ByteVocabulary, read_tokenizer_json

CHUNK_SYMBOLS = 128
MAX_TRANSITIONS = 1_000_000

# Only a chunk's *head*, the symbols up to and including the first reset, depends on the entry state, so a state map
# stores the head's range. The remainder always emits ``count`` tokens and ends in state ``exit``. If there is no
# reset, the head spans the whole chunk.
_STATE_MAP = np.dtype(
    [("head_start", "i8"), ("head_stop", "i8"), ("exit", "i8"), ("count", "i8")]
)
_NO_RESET = -1
_MIN_VECTORIZED_LANES = 32


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) columns for each full text.

    Counts match a byte-level BPE tokenizer without BOS or EOS tokens. A special token that appears literally
    in a text counts as one token. Empty and null texts have zero bytes and zero tokens.
    """
    definition = read_tokenizer_json(tokenizer_file)

    def count_batch(texts: pa.Array) -> pa.Array:
        if len(_transducer(definition)) > MAX_TRANSITIONS:
            _transducer.cache_clear()
        return pa.array(count_tokens_batch(_transducer(definition), texts))

    count_cols = {
        "n_bytes": octet_length(whole_text(text_col)).cast("long"),
        "n_tokens": map_slices(whole_text(text_col), count_batch, "long"),
    }
    return docs.withColumns(count_cols).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def count_tokens_batch(
    transducer: CountingTransducer, texts: pa.Array, chunk_symbols: int = CHUNK_SYMBOLS
) -> np.ndarray:
    """Return the number of tokens in each of ``texts``."""
    lengths = pc.utf8_length(texts).to_numpy()
    symbols = np.insert(
        to_code_points(get_flat_bytes(texts).tobytes().decode()),
        sizes_to_offsets(lengths)[1:],
        END_SYMBOL,
    )
    text_offsets = sizes_to_offsets(lengths + 1)
    chunk_offsets = np.union1d(np.arange(0, len(symbols), chunk_symbols), text_offsets)

    reader = _ChunkReader(transducer, symbols)
    initial_map = np.array([(0, 0, START_STATE, 0)], _STATE_MAP)
    cumulative_counts = reader.scan(
        np.concatenate([initial_map, reader.state_maps(chunk_offsets)])
    )["count"]
    return np.diff(cumulative_counts[np.searchsorted(chunk_offsets, text_offsets)])


class _ChunkReader:
    def __init__(self, transducer: CountingTransducer, symbols: np.ndarray):
        self._transducer = transducer
        self._symbols = symbols

    def state_maps(self, offsets: np.ndarray) -> np.ndarray:
        """Compute the state map of each chunk between consecutive ``offsets``."""
        starts, stops = offsets[:-1], offsets[1:]
        all_resets = np.flatnonzero(find_reset_points(self._symbols))
        first_reset = all_resets[np.searchsorted(all_resets, starts)]
        maps = np.zeros(len(starts), _STATE_MAP)
        maps["head_start"], maps["head_stop"], maps["exit"] = (
            starts,
            np.minimum(first_reset + 1, stops),
            _NO_RESET,
        )

        with_reset = np.flatnonzero(first_reset < stops)
        states, _ = self._transducer.step(
            np.full(len(with_reset), START_STATE),
            self._symbols[first_reset[with_reset]],
        )
        maps["exit"][with_reset], maps["count"][with_reset] = self._run(
            states, first_reset[with_reset] + 1, stops[with_reset]
        )
        return maps

    def scan(self, maps: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan of ``maps`` in logarithmic depth and linear work (Ladner and Fischer, 1980)."""
        if len(maps) == 1:
            return maps
        pair_prefixes = self.scan(self._compose(maps[:-1:2], maps[1::2]))
        prefixes = maps.copy()
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = self._compose(
            pair_prefixes[: (len(maps) - 1) // 2], maps[2::2]
        )
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compose state maps elementwise. Each ``second`` chunk must directly follow its ``first`` chunk in the text."""
        composed = second.copy()
        composed["head_start"] = first["head_start"]
        with_reset = np.flatnonzero(first["exit"] != _NO_RESET)
        first = first[with_reset]
        second = second[with_reset]
        states, counts = self._run(
            first["exit"], second["head_start"], second["head_stop"]
        )
        composed["head_stop"][with_reset] = first["head_stop"]
        composed["exit"][with_reset] = np.where(
            second["exit"] == _NO_RESET, states, second["exit"]
        )
        composed["count"][with_reset] += first["count"] + counts
        return composed

    def _run(
        self, states: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer over one symbol range per lane and return the final states and token counts."""
        longest_first = np.argsort(starts - stops, kind="stable")
        states = states[longest_first]
        positions = starts[longest_first]
        stops = stops[longest_first]
        counts = np.zeros(len(states), np.int64)
        num_active = len(states)
        while (
            num_active := int(
                np.count_nonzero(positions[:num_active] < stops[:num_active])
            )
        ) > _MIN_VECTORIZED_LANES:
            states[:num_active], emitted = self._transducer.step(
                states[:num_active], self._symbols.take(positions[:num_active])
            )
            counts[:num_active] += emitted
            positions[:num_active] += 1
        for lane in range(num_active):
            remaining_symbols = self._symbols[positions[lane] : stops[lane]].tolist()
            states[lane], emitted = self._transducer.walk(
                int(states[lane]), remaining_symbols
            )
            counts[lane] += emitted
        original_order = np.argsort(longest_first)
        return states[original_order], counts[original_order]


@lru_cache(maxsize=1)
def _transducer(definition: str) -> CountingTransducer:
    return CountingTransducer(ByteVocabulary.parse(definition))
