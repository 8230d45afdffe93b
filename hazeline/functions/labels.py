"""Classify particles and wavelengths."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Inclusive Angstrom exponent thresholds for fine and coarse particles.
FINE_MIN_ANGSTROM = 1.5
COARSE_MAX_ANGSTROM = 1.0

# Inclusive wavelength bounds in nanometres: visible light, and the ranges where each particle size dominates extinction.
VISIBLE_MIN_NM = 400
VISIBLE_MAX_NM = 700
FINE_SENSITIVE_MAX_NM = 500
COARSE_SENSITIVE_MIN_NM = 800


def particle_type(exponent: Column) -> Column:
    """Classify particles as 'fine', 'coarse' or 'mixed' by Angstrom exponent; null if the exponent is null."""
    return (
        when(exponent >= FINE_MIN_ANGSTROM, "fine")
        .when(exponent > COARSE_MAX_ANGSTROM, "mixed")
        .when(exponent.isNotNull(), "coarse")
    )


def particle_group(type_name: Column) -> Column:
    """Normalize any spelling of a particle type to its dashboard group: 'Fine', 'Coarse' or 'Other'."""
    # Exact matches skip the regex for common values. Avoid lower(): each JVM would spend seconds building case tables.
    return (
        when(type_name == "fine", "Fine")
        .when(type_name == "coarse", "Coarse")
        .when(type_name == "mixed", "Other")
        .when(type_name.rlike("(?i)fine"), "Fine")
        .when(type_name.rlike("(?i)coarse"), "Coarse")
        .otherwise("Other")
    )


def spectral_band(wavelength: Column) -> Column:
    """Classify a wavelength as 'UV', 'VIS' or 'NIR'."""
    return (
        when(wavelength.between(VISIBLE_MIN_NM, VISIBLE_MAX_NM), "VIS")
        .when(wavelength < VISIBLE_MIN_NM, "UV")
        .when(wavelength > VISIBLE_MAX_NM, "NIR")
    )


def sensitive_aerosol(wavelength: Column) -> Column:
    """Classify a wavelength by the particle size it is most sensitive to."""
    return (
        when(wavelength <= FINE_SENSITIVE_MAX_NM, "fine-sensitive")
        .when(wavelength < COARSE_SENSITIVE_MIN_NM, "balanced")
        .when(wavelength.isNotNull(), "coarse-sensitive")
    )


def clip_aod(aod: Column) -> Column:
    """Clip negative optical depth, which is instrument noise, to zero. Nulls are preserved."""
    return when(aod < 0, 0.0).otherwise(aod)
