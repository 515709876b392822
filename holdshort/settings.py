"""Settings for aircraft classification and airport congestion scoring."""

from dataclasses import dataclass
from datetime import timedelta

DEFAULT_RADIUS_KM = 50.0


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for classifying aircraft activity from a single position report."""

    terminal_ceiling_m: float = 5000.0
    climb_rate_ms: float = 1.0
    arrival_ceiling_m: float = 500.0
    departure_ceiling_m: float = 2000.0
    holding_floor_m: float = 1000.0
    holding_ceiling_m: float = 4000.0
    holding_rate_ms: float = 2.0
    holding_radius_km: float = 35.0
    runway_ceiling_m: float = 1500.0


@dataclass(frozen=True)
class Weights:
    """Per-aircraft contribution to an airport's congestion score, by activity."""

    inbound: float = 2.0
    outbound: float = 1.5
    holding: float = 2.5
    runway: float = 1.0
    aircraft: float = 0.5


@dataclass(frozen=True)
class Settings:
    """Configuration for computing metrics from position reports.

    Attributes:
        radius_km: Reports farther than this from every tracked airport are ignored.
        window: Length of a scoring window.
        holding_gap: Maximum gap between reports within one holding episode.
        freshness: How long an aircraft stays on the boards after its last report.
    """

    radius_km: float = DEFAULT_RADIUS_KM
    window: timedelta = timedelta(minutes=1)
    holding_gap: timedelta = timedelta(minutes=3)
    freshness: timedelta = timedelta(minutes=2)
    thresholds: Thresholds = Thresholds()
    weights: Weights = Weights()

    def __post_init__(self) -> None:
        if not self.radius_km >= 0:
            raise ValueError(f"radius_km must be zero or more, got {self.radius_km}")
        for name in ("window", "holding_gap", "freshness"):
            if getattr(self, name) <= timedelta(0):
                raise ValueError(f"{name} must be positive, got {getattr(self, name)}")


DEFAULTS = Settings()
