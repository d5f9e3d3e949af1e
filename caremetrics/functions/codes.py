"""Code lists and value sets used by the staging models and the measures.

Prefix sets are matched with startswith on the raw, untrimmed, case-sensitive code;
exact sets with isin.
"""

# ICD-10 prefixes of diabetes mellitus (the diabetes cohort and the 'Diabetes' category).
DIABETES_PREFIXES = ("E10", "E11", "E12", "E13", "E14")

# ICD-10 prefixes of the 'Hypertension' category (I14 is not among them).
HYPERTENSION_PREFIXES = ("I10", "I11", "I12", "I13", "I15")

# The 'Cancer' category: codes starting with C, except those starting with C9.
CANCER_PREFIX = "C"
CANCER_EXCLUDED_PREFIX = "C9"

# The 'Mental Health' category: codes starting with F.
MENTAL_HEALTH_PREFIX = "F"

# CPT/HCPCS codes of a mammography.
MAMMOGRAPHY_CODES = ("77065", "77066", "77067", "G0202", "G0204")

# Colorectal cancer tests: CPT code and the years for which a test is valid.
COLORECTAL_TESTS = {"colonoscopy": ("45378", 10), "sigmoidoscopy": ("45330", 5), "stool_test": ("82274", 1)}

# CPT codes counted as a surgical procedure by the surgical inpatient death measure.
SURGICAL_CODES = (
    "0016T", "0017T", "0018T", "0019T", "0020T",
    "10021", "10040", "10060", "10080", "10120",
    "11000", "11010", "11011", "11012",
)

# ICD-10 codes used as a proxy for death during a stay.
DEATH_PROXY_CODES = ("Z78.1", "R99")

# An A1c lab is one with this exact code, or whose name contains this text in any case.
A1C_LAB_CODE = "A1C"
A1C_LAB_NAME_FRAGMENT = "hemoglobin a1c"

# Encounter types, compared exactly.
INPATIENT = "Inpatient"
OUTPATIENT = "Outpatient"
EMERGENCY = "Emergency"
FEMALE = "Female"
