"""Valid sensor measurement ranges and derived quantities."""

# Sensor measurement ranges, in °C and %. Out-of-range values are error codes or faults.
TEMPERATURE_RANGE = (-40, 80)
HUMIDITY_RANGE = (0, 100)

# Both predicates are null for null input and false for NaN, which Spark sorts above every number.
IS_VALID_TEMPERATURE = "(temperature BETWEEN {} AND {})".format(*TEMPERATURE_RANGE)
IS_VALID_HUMIDITY = "(humidity BETWEEN {} AND {})".format(*HUMIDITY_RANGE)

# Coefficients of the Magnus formula for the vapour pressure over water.
MAGNUS_SLOPE = 17.62
MAGNUS_OFFSET = 243.12


def dew_point(temperature: str, humidity: str) -> str:
    """Compute the dew point in °C using the Magnus formula. Humidity must be above 0."""
    celsius = f"double({temperature})"
    gamma = (
        f"(ln(double({humidity}) / 100)"
        f" + {MAGNUS_SLOPE}D * {celsius} / ({MAGNUS_OFFSET}D + {celsius}))"
    )
    return f"({MAGNUS_OFFSET}D * {gamma} / ({MAGNUS_SLOPE}D - {gamma}))"
