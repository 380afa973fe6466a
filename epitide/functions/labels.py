"""Category labels and mapping expressions for reporting on cases, weeks and locations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Notification sex codes mapped to dashboard labels.
SEX_LABELS = {"M": "Masculino", "F": "Femenino"}
UNKNOWN_SEX = "No especificado"

# Age units per year. Any other unit, including A, is treated as years.
AGE_UNITS_PER_YEAR = {"M": 12.0, "D": 365.0}

# Public health age bands in ascending order, mapped to their exclusive upper bounds.
AGE_BANDS = {
    "0-4": 5,
    "5-11": 12,
    "12-17": 18,
    "18-29": 30,
    "30-44": 45,
    "45-59": 60,
    "60+": None,
}
UNKNOWN_AGE = "Sin dato"

# Phrases in the disease text mapped to severity labels. The first match wins.
SEVERITY_PHRASES = {
    "SIN SIGNOS": "Sin signos de alarma",
    "CON SIGNOS": "Con signos de alarma",
    "GRAVE": "Grave",
}
SEVERE = "Grave"
UNKNOWN_SEVERITY = "Otro"

# The expected ICD-10 code for each severity.
SEVERITY_CODES = {
    "Sin signos de alarma": "A97.0",
    "Con signos de alarma": "A97.1",
    "Grave": "A97.2",
}

# Categorical columns of the fact table and their possible values after cleaning.
CATEGORIES = {
    "severity": (*SEVERITY_PHRASES.values(), UNKNOWN_SEVERITY),
    "sex": (*SEX_LABELS.values(), UNKNOWN_SEX),
    "age_band": (*AGE_BANDS, UNKNOWN_AGE),
}


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first rule whose condition is true, or ``default``."""
    (condition, value), *remaining_rules = rules
    case_expr = F.when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def recode(
    code: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up a code in a small mapping, returning ``default`` for unknown or null codes."""
    return first_match(
        ((code == key, value) for key, value in mapping.items()), default
    )


def encode_label(label: Column, known_labels: Sequence[str]) -> Column:
    """Encode a known label as its index. Other labels are prefixed with ``=``; null stays null."""
    label_to_code = {name: str(index) for index, name in enumerate(known_labels)}
    return recode(label, label_to_code, F.concat(F.lit("="), label))


def decode_label(code: Column, known_labels: Sequence[str]) -> Column:
    """Decode a label encoded by :func:`encode_label`."""
    code_to_label = {str(index): name for index, name in enumerate(known_labels)}
    return recode(code, code_to_label, F.substr(code, F.lit(2)))


def bucketize(
    value: Column, lower_bounds: Sequence[tuple[str, float]], lowest_label: str
) -> Column:
    """Return the label of the first inclusive lower bound that ``value`` meets.

    Bounds must be in descending order. Values below all bounds get ``lowest_label``, and null
    stays null.
    """
    rules = [(value >= lower_bound, label) for label, lower_bound in lower_bounds]
    return first_match([*rules, (value.isNotNull(), lowest_label)])


def age_in_years(age: Column, unit: Column) -> Column:
    """Convert an age given in years, months or days to years."""
    return age / recode(unit, AGE_UNITS_PER_YEAR, 1.0)


def age_band(age_years: Column, bands: Mapping[str, int | None] = AGE_BANDS) -> Column:
    """Map an age to its band. Negative ages fall in the youngest band."""
    rules = (
        (
            age_years.isNotNull() if upper_bound is None else age_years < upper_bound,
            band,
        )
        for band, upper_bound in bands.items()
    )
    return first_match(rules, UNKNOWN_AGE)


def age_band_sort_key(band: Column) -> Column:
    """Return a 1-based sort key that orders bands by age, with unknown last.

    Sorting the labels as strings would put 5-11 after 45-59.
    """
    return recode(
        band, {name: n for n, name in enumerate([*AGE_BANDS, UNKNOWN_AGE], start=1)}
    )


def classify_severity(
    disease: Column, phrases: Mapping[str, str] = SEVERITY_PHRASES
) -> Column:
    """Derive the severity from the disease text using case-insensitive phrase matching.

    Most texts contain the first phrase verbatim, so a fast path checks it without upper-casing.
    """
    first_phrase, first_severity = next(iter(phrases.items()))
    rules = (
        (F.upper(disease).contains(phrase), severity)
        for phrase, severity in phrases.items()
    )
    return first_match(
        [(disease.contains(first_phrase), first_severity), *rules], UNKNOWN_SEVERITY
    )


def severe_flag(severity: Column) -> Column:
    """Return 1 for a severe case and 0 otherwise, so that severe cases can be summed."""
    return severity.eqNullSafe(SEVERE).cast("int")
