"""Filter and search parameters for the standard reports and searches."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class ReportSettings:
    fiscal_year: int = 2025
    calendar_year: int = 2025
    lane_count: int = 20
    spot_since: str = "2024-01-01"
    origin_cities: Sequence[str] = ("St Orlen", "Veskamoor")
    linehaul_mode: str | None = None
    plant_pair_prefix: str = "qv11-"
    directions: Sequence[str] = ("LH", "STO")
    bol_pattern: str = "LH400000001|IB400000002|STO400000003|IB40000000"
    bol_wildcards: Sequence[str] = ("%LH40000007%", "IB4000001%", "STO%77")
    reference_fragment: str = "00012"
    load_id: str = "710000000000"


DEFAULT_SETTINGS = ReportSettings()
