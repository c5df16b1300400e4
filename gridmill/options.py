"""User-configurable settings for table detection and repair."""

from dataclasses import dataclass
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from gridmill.operators.row_roles import RoleModel

HEADER_MODES = ("auto", "first", "none")
AXIS_STRATEGIES = ("lines", "text")
PAGE_GAPS = ("region_gap_y", "region_gap_x", "table_gap_y")

# Enough rows for a banner, two levels of groups and the labels.
STACKED_HEADER_ROWS = 4

# The labels that together identify the header row of a gaming report.
GAMING_MARKERS = ("game theme", "coin-in", "coin-out")


@dataclass(frozen=True)
class RepairOptions:
    """Options that enable and configure the repair passes.

    Attributes:
        header: ``auto`` detects per table whether row 0 is a header, ``first`` always treats it as one,
            ``none`` never does.
        header_rows: maximum number of header rows. Banners and group labels above the last one are excluded
            from the records, and the groups become part of the labels.
        merge_wrapped_rows: merge sparse continuation rows into the row above.
        split_titles_after_blank_run: split a title from the row that ends a run of blank cells.
        split_embedded_titles: move titles embedded in data cells into separate rows.
        split_numeric_suffix: move trailing text after a number into a separate row.
        drop_duplicate_columns: drop columns whose label is duplicated in the marker header.
        min_blank_run: minimum number of consecutive blank first cells that count as a run.
        max_wrapped_cells: maximum number of values in a continuation row.
        max_misread: maximum edit distance for fuzzy matching of embedded titles and marker labels.
        markers: lowercase labels that together identify the marker header.
        role_model: trained row role model used instead of the rule-based check to merge wrapped rows. Its roles
            describe rows as decoded, so merging runs before any split pass.
    """

    header: str = "auto"
    merge_wrapped_rows: bool = True
    split_titles_after_blank_run: bool = True
    split_embedded_titles: bool = True
    split_numeric_suffix: bool = True
    drop_duplicate_columns: bool = True
    min_blank_run: int = 2
    max_wrapped_cells: int = 2
    max_misread: int = 0
    markers: tuple[str, ...] = GAMING_MARKERS
    role_model: "RoleModel | None" = None
    header_rows: int = 1

    def __post_init__(self) -> None:
        if self.header not in HEADER_MODES:
            raise ValueError(
                f"header must be one of {HEADER_MODES}, not {self.header!r}"
            )
        if min(self.min_blank_run, self.max_wrapped_cells, self.max_misread) < 0:
            raise ValueError(
                "min_blank_run, max_wrapped_cells and max_misread cannot be negative"
            )
        if self.header_rows < 1 or (self.header_rows > 1 and self.header == "none"):
            raise ValueError(
                "header_rows must be at least 1, and no more than that without a header"
            )
        if not self.markers:
            raise ValueError("markers needs at least one label")
        object.__setattr__(
            self, "markers", tuple(marker.lower() for marker in self.markers)
        )


@dataclass(frozen=True)
class DetectionSettings:
    """Settings for detecting tables from page geometry. Distances are in points.

    Attributes:
        snap_tolerance: parallel ruling lines within this distance are snapped together.
        join_tolerance: segments of a ruling line are joined across gaps up to this size.
        edge_min_length: ruling lines shorter than this are dropped after joining.
        intersection_tolerance: a ruling line that ends within this distance of another still intersects it.
        text_tolerance: words within this distance share a text line or, without ruling lines, a column.
        vertical_strategy: infer columns from drawn ``lines`` or from gaps in the ``text``.
        horizontal_strategy: the same for rows. An axis with no strategy defaults to the decoder's.
        region_gap_y: vertical gaps larger than this split a page into regions.
        region_gap_x: horizontal gaps larger than this split a page into regions.
        table_gap_y: maximum vertical gap that a borderless table can continue across, if its columns line up.
    """

    snap_tolerance: float = 3.0
    join_tolerance: float = 3.0
    edge_min_length: float = 3.0
    intersection_tolerance: float = 3.0
    text_tolerance: float = 3.0
    vertical_strategy: str | None = None
    horizontal_strategy: str | None = None
    region_gap_y: float = 20.0
    region_gap_x: float = 30.0
    table_gap_y: float = 60.0

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if name.endswith("_strategy"):
                if value not in (None, *AXIS_STRATEGIES):
                    raise ValueError(
                        f"{name} must be one of {AXIS_STRATEGIES}, not {value!r}"
                    )
            elif not value >= 0:
                raise ValueError(
                    f"{name} must be a distance of 0 or more, not {value!r}"
                )

    def as_keywords(self) -> dict[str, float | str]:
        """Return non-null settings as kwargs. Default gaps are omitted, as third-party decoders do not support them."""
        gap_defaults = {name: getattr(DetectionSettings, name) for name in PAGE_GAPS}
        return {
            name: value
            for name, value in vars(self).items()
            if value != gap_defaults.get(name)
        }
