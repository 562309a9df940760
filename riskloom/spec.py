"""Column roles, header aliases, tokens, thresholds and rule codes of the screening preset.

Every operator reads its clinical vocabulary from here, so another screening
programme can swap in its own preset without touching the operators.
"""

from __future__ import annotations

# The 13 model features, in the order the model sees them.
FEATURES: tuple[str, ...] = (
    "age",
    "menarche",
    "menopause",
    "agefirst",
    "children",
    "breastfeeding",
    "nrelbc",
    "imc",
    "weight",
    "exercise",
    "alcohol",
    "tobacco",
    "allergies",
)

# Features cleaned as numbers (first number in the text) and as yes/no tokens.
NUMERIC_FEATURES: tuple[str, ...] = ("age", "menarche", "agefirst", "children", "nrelbc", "imc", "weight")
BINARY_FEATURES: tuple[str, ...] = ("menopause", "breastfeeding", "exercise", "alcohol", "tobacco", "allergies")

# Numeric features that are median-filled and standardised; nrelbc passes through untouched.
SCALED_FEATURES: tuple[str, ...] = ("age", "menarche", "agefirst", "children", "imc", "weight")
PASSTHROUGH_FEATURES: tuple[str, ...] = ("nrelbc",)

SIDE_COLUMN = "breast_side"
LABEL_COLUMN = "cancer"

# The canonical cohort table: features, then side, then label.
COHORT_COLUMNS: tuple[str, ...] = FEATURES + (SIDE_COLUMN, LABEL_COLUMN)

# Accepted header spellings per canonical column (English, Spanish, Indonesian).
# Headers and aliases are compared after lower-casing, turning '-' and '_' into
# spaces and then removing all spaces.
HEADER_ALIASES: dict[str, tuple[str, ...]] = {
    "age": ("age", "edad", "umur", "years", "age(years)"),
    "menarche": ("menarche", "ageatmenarche", "age at menarche", "agemenarche"),
    "menopause": ("menopause", "menopausal", "is_menopause"),
    "agefirst": ("agefirst", "age at first birth", "agefirstchild", "age at first childbirth"),
    "children": ("children", "numchildren", "parity", "number of children"),
    "breastfeeding": ("breastfeeding", "breast feeding", "lactation", "lactating"),
    "nrelbc": ("nrelbc", "nrelativesbc", "family_history_bc", "relatives_bc"),
    "imc": ("imc", "bmi", "body mass index"),
    "weight": ("weight", "peso"),
    "exercise": ("exercise", "physical_activity", "physical activity"),
    "alcohol": ("alcohol", "alcohol_intake"),
    "tobacco": ("tobacco", "smoke", "smoking"),
    "allergies": ("allergies", "allergy"),
    "breast_side": ("breast_side", "breast", "side"),
    "cancer": ("cancer", "target", "diagnosis"),
}

# Yes/no tokens, compared after trimming white space and lower-casing.
TRUE_TOKENS: tuple[str, ...] = ("yes", "y", "si", "sí", "true", "t", "1", "1.0")
FALSE_TOKENS: tuple[str, ...] = ("no", "n", "false", "f", "0", "0.0")

# Cell texts read as missing, matched exactly (the defaults of the pandas CSV reader).
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Short forms of the breast side, after trimming and lower-casing.
SIDE_SYNONYMS: dict[str, str] = {"r": "right", "l": "left", "both": "bilateral"}

# Risk cuts: the default high-risk cut (the Youden threshold of a previously fitted model) and the medium cut.
DEFAULT_THRESHOLD_HIGH = 0.834748387336731
DEFAULT_THRESHOLD_MEDIUM = 0.35
# Medical advice tiers, fixed and independent of the band overrides.
MEDICAL_TIER_HIGH = 0.5
MEDICAL_TIER_MEDIUM = 0.35
# Cut for the hard 0/1 prediction of a probability.
PREDICTION_CUT = 0.5

# Rule codes in output order.
LIFESTYLE_CODES: tuple[str, ...] = (
    "stop_smoking",
    "reduce_alcohol",
    "exercise",
    "lose_weight",
    "balanced_diet",
    "breastfeeding",
)
MEDICAL_CODES: tuple[str, ...] = ("consult", "imaging", "screening_interval", "routine_screening", "genetic_counselling")

# Risk bands and the words the result screen shows for them.
BAND_LABELS: dict[str, str] = {"high": "High", "medium": "Moderate", "low": "Low"}
STATUS_AT_RISK = "At risk"
STATUS_NOT_AT_RISK = "Not at risk"
DEFAULT_ADVICE = "default_advice"

# Seed shared by the split, the folds and the model.
SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 3

# Default boosted-tree settings and the tuning grid.
DEFAULT_MODEL_PARAMS: dict[str, float] = {
    "n_estimators": 400,
    "max_depth": 4,
    "learning_rate": 0.05,
    "subsample": 0.9,
    "colsample": 0.9,
    "min_child_weight": 1.0,
    "gamma": 0.0,
}
TUNING_GRID: dict[str, tuple] = {
    "n_estimators": (300, 400, 600, 800),
    "max_depth": (3, 4, 5, 6),
    "learning_rate": (0.03, 0.05, 0.07, 0.1),
    "subsample": (0.7, 0.85, 1.0),
    "colsample": (0.7, 0.85, 1.0),
    "min_child_weight": (1.0, 2.0, 5.0),
    "gamma": (0.0, 0.1, 0.2),
}
TUNING_CANDIDATES = 20

# File formats of the intake folders.
DATA_FORMATS: tuple[str, ...] = ("csv", "zip", "xlsx")
UNSUPPORTED_FORMATS: tuple[str, ...] = ("xls",)
INTAKE_ROOT = "intake"


def header_key(text: str) -> str:
    """Comparison key of a header or alias: lower-cased, '-', '_' and all white space removed."""
    return "".join(text.strip().lower().replace("-", " ").replace("_", " ").split())


def alias_keys() -> dict[str, str]:
    """Map from the comparison key of every alias to its canonical column."""
    out: dict[str, str] = {}
    for canonical, spellings in HEADER_ALIASES.items():
        for spelling in spellings:
            out.setdefault(header_key(spelling), canonical)
    return out


# The exploratory notebook's own recipe: exact, case-sensitive header renames
# (its 'Breast' -> breastfeeding entry is left out: that column holds the side).
NOTEBOOK_RENAMES: dict[str, str] = {
    "BMI": "imc", "bmi": "imc", "imc": "imc",
    "Weight": "weight", "weight": "weight",
    "Age": "age", "age": "age",
    "Menarche": "menarche", "menarche": "menarche",
    "Menopause": "menopause", "menopause": "menopause",
    "AgeFirstBirth": "agefirst", "agefirst": "agefirst",
    "Children": "children", "children": "children",
    "Breastfeeding": "breastfeeding", "breastfeeding": "breastfeeding",
    "RelativesBC": "nrelbc", "nrelbc": "nrelbc",
    "Exercise": "exercise", "exercise": "exercise",
    "Alcohol": "alcohol", "alcohol": "alcohol",
    "Tobacco": "tobacco", "tobacco": "tobacco",
    "Allergies": "allergies", "allergies": "allergies",
    "Cancer": "cancer", "cancer": "cancer",
}
# Its value recode of yes/no words for the binary columns and the label.
NOTEBOOK_RECODE: dict[str, float] = {"Yes": 1.0, "No": 0.0, "Y": 1.0, "N": 0.0, "yes": 1.0, "no": 0.0}
NOTEBOOK_RECODED_COLUMNS: tuple[str, ...] = ("menopause", "breastfeeding", "exercise", "alcohol", "tobacco", "cancer")
# Presence flags: 0 when missing or one of the column's negative words (lower-cased), else 1.
NOTEBOOK_PRESENCE_NEGATIVES: dict[str, tuple[str, ...]] = {
    "allergies": ("no", "0", "0.0", "false"), "nrelbc": ("none", "no", "0", "0.0", "false"),
}
