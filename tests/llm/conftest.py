"""Hypothesis settings for the corpus tests."""

from hypothesis import HealthCheck, settings

# Disable timing checks: Spark runs on the same machine, so per-example timings are unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")
