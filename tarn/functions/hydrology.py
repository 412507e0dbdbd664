"""Unit conversions and quantities derived from river flow."""

SECONDS_PER_DAY = 86400
KELVIN_AT_ZERO_CELSIUS = 273.15


def residence_time(discharge: str) -> str:
    """Return the relative residence time of a constant-volume lake, or NULL for zero discharge."""
    return f"try_divide(1D, {discharge})"


def daily_volume(discharge: str) -> str:
    """Convert discharge in m3/s to daily volume in cubic metres."""
    return f"({discharge} * {SECONDS_PER_DAY})"


def nutrient_flux(discharge: str, concentration: str) -> str:
    """Compute nutrient flux in kg/day from discharge in m3/s and concentration in ug/l."""
    return f"({discharge} * {concentration} * {SECONDS_PER_DAY}e-6)"


def kelvin_to_celsius(kelvin: str) -> str:
    """Convert a temperature from kelvin to degrees Celsius."""
    return f"({kelvin} - {KELVIN_AT_ZERO_CELSIUS}D)"
