from hypothesis import HealthCheck, settings

# Disable timing checks: a Spark session in the same process makes example run times vary.
settings.register_profile(
    "patient", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("patient")
