"""Study specification: classes, feature sets, cutoffs, code tables and clinical rules.

Every operator takes its constants from here (or from arguments that default to
these), so a different study only needs a different set of values.
"""

from __future__ import annotations

# Classes in tie-break order: an argmax tie goes to the earlier class.
CLASSES = ("ALL", "AML", "APL")
CLASS_CODE = {"ALL": 0, "AML": 1, "APL": 2}

# The nine routine labs, in SI units.
LAB9 = (
    "MCV_fL",
    "PT_percent",
    "LDH_UI_L",
    "MCHC_g_L",
    "WBC_G_L",
    "Fibrinogen_g_L",
    "Monocytes_G_L",
    "Platelets_G_L",
    "Lymphocytes_G_L",
)

# The ten model features, in model order (no WBC; monocyte percentage derived).
MODEL10 = (
    "Fibrinogen_g_L",
    "MCV_fL",
    "Monocytes_percent",
    "LDH_UI_L",
    "PT_percent",
    "MCHC_g_L",
    "Lymphocytes_G_L",
    "age",
    "Monocytes_G_L",
    "Platelets_G_L",
)

# Age, the nine labs and monocyte percentage: the unscaled features of pooled outlier screening.
FULL11 = ("age",) + LAB9 + ("Monocytes_percent",)

# Columns counted by the 20% missing-value rule: the nine labs plus monocyte percentage.
PRUNE_COLUMNS = LAB9 + ("Monocytes_percent",)

# Features summarised in descriptive tables: age and the nine labs.
DESCRIBE_FEATURES = ("age",) + LAB9

# Probability cutoffs per class: "overall" (accuracy-optimal) and "confident" (PPV-optimal).
CUTOFFS = {
    "overall": {"ALL": 0.4528432, "AML": 0.5001304, "APL": 0.3770665},
    "confident": {"ALL": 0.9593636, "AML": 0.9448341, "APL": 0.7487954},
}

# ICD-10 diagnosis codes that define each class (exact string match).
DIAGNOSIS_CODES = {
    "ALL": ("C91.00", "C91.30", "C91.50", "C91.60", "C91.80", "C91.90"),
    "AML": ("C92.00", "C92.50", "C92.60", "C92.70", "C92.80", "C92.90"),
    "APL": ("C92.40",),
}

# OPS procedure codes whose encounters are excluded from the cohort.
EXCLUDED_PROCEDURES = ("8-860", "8-863")

# Lab code -> (target SI column, factor from the source unit, SI unit).
LAB_CODES = {
    "zMCV": ("MCV_fL", 1.0, "fL"),
    "zTPZCS": ("PT_percent", 1.0, "%"),
    "zLDH": ("LDH_UI_L", 1.0, "U/L"),
    "zMCHC": ("MCHC_g_L", 10.0, "g/L"),
    "zLEUA": ("WBC_G_L", 1.0, "G/L"),
    "zFIBRCS": ("Fibrinogen_g_L", 0.01, "g/L"),
    "zMON#": ("Monocytes_G_L", 1.0, "G/L"),
    "zTHRA": ("Platelets_G_L", 1.0, "G/L"),
    "zLYM#": ("Lymphocytes_G_L", 1.0, "G/L"),
    "zMONOMA": ("Monocytes_G_L", 1.0, "G/L"),
    "zLYMPMA": ("Lymphocytes_G_L", 1.0, "G/L"),
}

# Primary lab code -> alternative code used only when the primary is absent.
FALLBACK_CODES = {"zMON#": "zMONOMA", "zLYM#": "zLYMPMA"}

# Minimum group sizes.
MIN_SITE_ROWS = 30  # a site is kept with more than this many rows
MIN_CHILD_ROWS = 30  # child cohort kept with more than this many rows
MIN_ADULT_ROWS = 30  # adult cohort kept with at least this many rows
MIN_CLASS_ROWS = 10  # a class needs at least this many rows for metrics
MIN_DRIFT_ROWS = 5  # a (site, class) needs at least this many rows for drift

# Adult age under the evaluation rule (age < 18 is a child) and the analysis rule (age <= 18).
ADULT_AGE = 18.0

# Sites left out of the adult cohort under the analysis rule.
ANALYSIS_ADULT_EXCLUDED_SITES = ("valmora", "kavadi", "vintera")

# Labels of the six clinical plausibility rules, in rule order (conditions in functions.clinical).
RULE_LABELS = (
    "WBC>20_Neut>20%:less_likely_leukemia",
    "Neut>80%:not_acute_leukemia_Sepsis",
    "NeutAbs>20.5:unlikely_leukemia",
    "WBC_12-18_Plt>150:likely_infection_not_AL",
    "WBC<4_Neut>40%:less_likely_leukemia",
    "NeutAbs<1.0_Plt>150:unlikely_AL",
)

# Outlier screening defaults.
CONFIDENCE_THRESHOLD = 0.9
LOF_NEIGHBOURS = 20
LOF_THRESHOLD = -1.5
FOREST_TREES = 100
FOREST_SAMPLE = 256
FOREST_THRESHOLD = -0.5
MULTI_CLASS_WARNING = 0.3

# Bootstrap defaults.
BOOTSTRAP_REPLICATES = 2000
Z_95 = 1.959964

# Site spreadsheets. Header aliases after trimming and lower-casing -> canonical column.
HEADER_ALIASES = {
    "id": "ID",
    "patient id": "ID",
    "age": "age",
    "age (years)": "age",
    "sex": "sex",
    "class": "class",
    "diagnose": "class",
    "diagnosis": "class",
    "ldh_iu_l": "LDH_UI_L",
    "ldh (u/l)": "LDH_UI_L",
    "mchc_g_dl": "MCHC_g_L",
    **{lab.lower(): lab for lab in LAB9},
}
SAMPLE_COLUMNS = ("ID", "age", "sex", "class") + LAB9
# Sites writing '.' as the thousands separator (and ',' as the decimal mark).
THOUSANDS_POINT_SITES = ("san_olivo", "tarnhollow", "porto_cereza")
# Sites reporting MCHC in g/dl (times 10 gives g/L).
MCHC_G_DL_SITES = ("marwick", "qirin")
# Sites coding sex as 0 (Male) and 1 (Female).
SEX_01_SITES = ("belmaro",)
