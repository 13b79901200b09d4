"""Constants shared by the reporting offices, the master data and warehouse consumers."""

from dataclasses import dataclass

# The year columns of a sheet, and the name suffix that marks a cleaned sheet.
SHEET_YEARS = (2018, 2019, 2020, 2021, 2022, 2023)
CLEANED_SUFFIX = "cleaned"

# Area code of the national aggregate. It is stored, but never ranked or graded.
AGGREGATE_AREA_CODE = 0

# Placeholder for dimension attributes that are blank in the master data.
EMPTY_ATTRIBUTE_PLACEHOLDER = "--EMPTY VALUE DATA--"

# The threshold column for each grade, best grade first, and the fallback grade.
GRADE_THRESHOLDS = {
    "A": "threshold_grade_a",
    "B": "threshold_grade_b",
    "C": "threshold_grade_c",
}
LOWEST_GRADE = "D"

# The quantile of an indicator's values used to compute each threshold.
THRESHOLD_QUANTILES = {
    "threshold_grade_a": 0.7,
    "threshold_grade_b": 0.55,
    "threshold_grade_c": 0.4,
}

# Income level codes, from lowest to highest.
INCOME_LEVELS = ("L", "LM", "UM", "H")

# Key columns of an area's time series and of a single cell within it.
SERIES_KEY = ("area_code", "indicator_code")
CELL_KEY = ("area_code", "indicator_code", "year")


@dataclass(frozen=True)
class Conventions:
    """Per-warehouse overrides of the defaults above. `quantiles` apply to grades A, B and C."""

    empty_attribute: str = EMPTY_ATTRIBUTE_PLACEHOLDER
    aggregate_area: int = AGGREGATE_AREA_CODE
    quantiles: tuple[float, ...] = tuple(THRESHOLD_QUANTILES.values())

    def __post_init__(self) -> None:
        bounds = [1, *self.quantiles, 0]
        if len(self.quantiles) != len(GRADE_THRESHOLDS) or bounds != sorted(
            bounds, reverse=True
        ):
            raise ValueError(
                f"expected three falling quantiles from 1 to 0, not {self.quantiles}"
            )

    @property
    def threshold_quantiles(self) -> dict[str, float]:
        return dict(zip(THRESHOLD_QUANTILES, self.quantiles))


DEFAULT_CONVENTIONS = Conventions()
