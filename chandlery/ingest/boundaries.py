"""Find candidate record boundaries in a block of a CSV or JSON file.

A block is scanned as an array of code units, without decoding it. The only parser state carried
over from earlier blocks is whether it starts inside quotes. No validation happens here: Spark
parses the text between two boundaries and accepts or rejects it.
"""

import codecs
import sys
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value, so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BlockScan(NamedTuple):
    """The offsets and nesting depths of a block's unquoted delimiters, and its final quote state.

    Depths are relative to the start of the block, and `rise` is the net change in depth.
    """

    marks: np.ndarray
    depths: np.ndarray
    quoted: bool
    rise: int


@dataclass(frozen=True)
class CsvRecords:
    """CSV syntax: every line feed ends a record or, if `multiline`, every unquoted line feed."""

    separator: str
    quote: str
    encoding: str
    multiline: bool

    record_depth: ClassVar[int] = 0
    # The prefix and suffix that make records from the middle of a file parse as a complete file.
    opener: ClassVar[str] = ""
    closer: ClassVar[str] = "\n"

    def of_file(self, head: bytes) -> "CsvRecords":
        """Return a copy with the byte order given by the file's BOM, little-endian by default."""
        encoding = codecs.lookup(self.encoding).name.removesuffix("-sig")
        if encoding in ("utf-16", "utf-32"):
            big_endian_bom = "\N{ZERO WIDTH NO-BREAK SPACE}".encode(f"{encoding}-be")
            encoding += "-be" if head.startswith(big_endian_bom) else "-le"
        return replace(self, encoding=encoding)

    @property
    def unit(self) -> np.dtype:
        """The NumPy dtype of one code unit."""
        line_feed = "\n".encode(self.encoding)
        return np.dtype(f"<u{len(line_feed)}")

    def binds_next(self, units: np.ndarray) -> np.ndarray:
        """Return a mask of quotes, which cannot end a block as they depend on the next unit."""
        return units == self._code(self.quote)

    def scan(
        self, units: np.ndarray, previous_unit: int | None, in_quotes: bool
    ) -> BlockScan:
        """Scan a block for record delimiters. `previous_unit` is None at the start of the file.

        An even-length run of quotes leaves the quote state unchanged. An odd-length run closes a
        quoted field, but opens one only at the start of a field, so a stray quote corrupts only
        its own record.
        """
        line_feed = self._code("\n")
        line_ends = np.flatnonzero(units == line_feed)
        if self.multiline:
            run_starts, _ = _find_odd_length_runs(units == self._code(self.quote))
            previous_unit = line_feed if previous_unit is None else previous_unit
            preceding_units = np.where(
                run_starts > 0, units[run_starts - 1], previous_unit
            )
            can_open = (preceding_units == line_feed) | (
                preceding_units == self._code(self.separator)
            )
            toggles = np.cumsum(can_open) + in_quotes
            toggles_at_reset = np.maximum.accumulate(np.where(can_open, 0, toggles))
            is_quoted = np.append(in_quotes, (toggles - toggles_at_reset) % 2 == 1)
            line_ends = line_ends[~is_quoted[np.searchsorted(run_starts, line_ends)]]
            in_quotes = bool(is_quoted[-1])
        return BlockScan(line_ends, np.zeros(len(line_ends), np.int64), in_quotes, 0)

    def _code(self, character: str) -> int:
        return int.from_bytes(character.encode(self.encoding), "little")


@dataclass(frozen=True)
class JsonElements:
    """JSON syntax: records are delimited by the commas of the top-level array."""

    encoding: ClassVar[str] = "utf-8"
    unit: ClassVar[np.dtype] = np.dtype(np.uint8)
    record_depth: ClassVar[int] = 1
    opener: ClassVar[str] = "["
    closer: ClassVar[str] = "]"

    def of_file(self, head: bytes) -> "JsonElements":
        """Return this syntax unchanged, since all JSON files are UTF-8."""
        return self

    def binds_next(self, units: np.ndarray) -> np.ndarray:
        """Return a mask of backslashes, which cannot end a block as they may escape what follows."""
        return units == ord("\\")

    def scan(
        self, units: np.ndarray, previous_unit: int | None, in_quotes: bool
    ) -> BlockScan:
        """Scan a block for unquoted commas and their nesting depths.

        Braces count as two levels, so commas in a top-level object are never at record depth.
        """
        is_quote = units == ord('"')
        _, escaped_offsets = _find_odd_length_runs(units == ord("\\"))
        is_quote[escaped_offsets[escaped_offsets < len(units)]] = False
        is_unquoted = np.logical_xor.accumulate(is_quote) == in_quotes

        delta_by_byte = np.zeros(256, np.int64)
        is_structural = np.zeros(256, bool)
        delta_by_byte[list(b"[]{},")], is_structural[list(b"[]{},")] = (
            1,
            -1,
            2,
            -2,
            0,
        ), True
        token_offsets = np.flatnonzero(is_structural[units] & is_unquoted)
        depth_deltas = delta_by_byte[units[token_offsets]]
        in_quotes ^= bool(np.count_nonzero(is_quote) % 2)
        return BlockScan(
            token_offsets[depth_deltas == 0],
            np.cumsum(depth_deltas)[depth_deltas == 0],
            in_quotes,
            int(depth_deltas.sum()),
        )


RecordSyntax = CsvRecords | JsonElements


def _find_odd_length_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each odd-length run of True values."""
    starts, ends = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    is_odd = (ends - starts) % 2 == 1
    return starts[is_odd], ends[is_odd]
