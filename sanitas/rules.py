"""Domain rules held as data.

The values here must equal the inspection domain's published rules for the
results to agree with existing dashboards and models, so they are stated
plainly, in their natural order.
"""

# Free-text columns of a raw inspection record that the cleaner normalises.
TEXT_COLUMNS = [
    "dba_name", "facility_type", "risk", "address", "city", "state",
    "inspection_type", "results", "violations",
]

# Feed columns dropped before cleaning (carried by the feed, never used).
DROPPED_COLUMNS = ["aka_name", "license_", "location"]

# Columns the landing area adds to every record.
LANDING_COLUMNS = ["source_file", "landed_at"]

# Results for which an inspection without violation text is still complete.
PASSING_RESULTS = ["Pass", "Pass w/ Conditions"]

# Canonical city spellings that fuzzy matching snaps to, and its cutoff.
CITY_OPTIONS = ["chicago", "berwyn"]
CITY_CUTOFF = 0.8

# Strict variant: indel-ratio cutoff (0-100) against "chicago", plus aliases.
STRICT_CITY_TARGET = "chicago"
STRICT_CITY_CUTOFF = 70
STRICT_CITY_ALIASES = {"chicagochicago": "chicago"}

# Risk labels rewritten after normalisation; other values pass through.
RISK_MAP = {
    "risk 1 high": "high",
    "risk 2 medium": "medium",
    "risk 3 low": "low",
}

# Substring rewrites applied by the service cleaner.
INSPECTION_TYPE_REWRITES = [("license reinspection", "license")]
RESULT_REWRITES = [("pass w conditions", "pass_w_conditions")]

# Facility categories: the first category with a keyword contained in the
# normalised facility type wins; no hit gives "unknown".
FACILITY_CATEGORIES = [
    ("condiments", ["juice bar", "ice cream", "dessert", "donut", "snack", "gym", "herbal"]),
    ("school", ["school", "charter", "public shcool", "teaching"]),
    ("butcher", ["butcher", "meat", "slaughter", "live"]),
    ("supportive_living", ["assisted living", "supportive", "senior", "rehab", "adult daycare",
                           "nursing home", "long term care"]),
    ("event", ["event", "venue", "hall", "rooftop", "banquet", "banquets", "theater", "catering",
               "stadium"]),
    ("gas_station", ["gas station", "station store", "station", "convenient store"]),
    ("restaurant", ["restaurant", "banquet", "diner", "taqueria", "bar", "pub", "cafeteria"]),
    ("mobile", ["mobile", "mobil", "dispenser", "truck", "prepared", "hot dog"]),
    ("grocery", ["grocery", "market", "store", "food mart"]),
    ("coffee", ["coffee", "tea", "cafe", "espresso", "kiosk"]),
    ("bakery", ["bakery", "paleteria", "donut", "dessert"]),
    ("bar", ["tavern", "liquor", "bar", "lounge", "brewery"]),
    ("cooking_school", ["cooking", "culinary", "training", "chef"]),
    ("child_services", ["daycare", "after school", "child", "children", "youth"]),
    ("church", ["church", "faith", "religious"]),
    ("commissary", ["commissary", "shared kitchen", "shelter"]),
    ("pantry", ["pantry", "free food"]),
    ("hotel", ["hotel", "lodge", "inn"]),
    ("warehouse", ["warehouse", "distribution"]),
    ("facility", ["facility", "services"]),
]

# Strict variant's category table.  A category listed twice keeps its first
# position with the keywords of its last listing.
STRICT_FACILITY_CATEGORIES = [
    ("hospital", ["hospital", "clinic"]),
    ("condiments", ["juice bar", "ice cream", "dessert", "donut", "snack", "gym", "herbal"]),
    ("school", ["school", "charter", "public shcool", "teaching"]),
    ("butcher", ["butcher", "meat", "slaughter", "live"]),
    ("supportive_living", ["assisted living", "supportive", "senior", "rehab", "adult daycare",
                           "nursing home", "long term care"]),
    ("event", ["event", "venue", "hall", "roof", "banquet", "banquets", "theater", "catering",
               "stadium"]),
    ("gas_station", ["gas station", "station store", "convenient store"]),
    ("restaurant", ["restaurant", "diner", "taqueria", "cafeteria"]),
    ("mobile", ["mobile", "mobil", "dispenser", "truck", "prepared", "hot dog", "popup"]),
    ("grocery", ["grocery", "market", "store", "food mart"]),
    ("coffee", ["coffee", "tea", "cafe", "espresso", "kiosk"]),
    ("bakery", ["bakery", "paleteria", "donut", "dessert"]),
    ("bar", ["tavern", "liquor", "bar", "lounge", "brewery"]),
    ("cooking_school", ["cooking", "culinary", "training", "chef"]),
    ("child_services", ["daycare", "after school", "child", "children", "youth"]),
    ("church", ["church", "faith", "religious"]),
    ("commissary", ["commissary", "commisary", "shared kitchen", "shelter"]),
    ("pantry", ["pantry", "free food"]),
    ("hotel", ["hotel", "lodge", "inn"]),
    ("warehouse", ["warehouse", "distribution", "wholesale"]),
    ("facility", ["facility", "services", "regulated"]),
]

# Strict inspection types: first substring hit gives the type; otherwise
# spaces become underscores.
STRICT_INSPECTION_TYPES = [
    ("canvass", "routine"),
    ("license", "license"),
    ("complaint", "complaint"),
    ("consultation", "consultation"),
    ("food poisoning", "food_poisoning"),
    ("short form", "complaint"),
    ("recent", "recent"),
    ("noninspection", "noninspection"),
]

# Per-code violation flags and code-group flags.
FLAG_CODES = [1, 2, 3, 4, 6, 7, 38]
FLAG_GROUPS = [
    ("supervision", [1, 2]),
    ("employee_health", [3, 4]),
    ("contamination", [23, 24, 25, 26, 27, 28]),
    ("temp_control", [18, 19, 20, 21, 22]),
    ("food_source", [11, 12, 13, 14]),
    ("equipment", [47, 49, 50, 51, 52]),
]

# Hand-hygiene codes: the service definition and the notebook definition.
HAND_HYGIENE_CODES = [5, 9, 10, 33, 34, 36, 61]
HAND_HYGIENE_CODES_NOTEBOOK = [5, 6, 7, 8, 33, 34, 36, 60, 61]

# Critical violation codes as mined from failure statistics (strings, as the
# events table stores codes as text).
CRITICAL_CODES = [
    "8", "9", "10", "11", "12", "13", "14", "16", "17", "18", "19", "20", "21", "22", "23",
    "25", "26", "27", "29", "30", "35", "40", "42", "47", "49", "50", "53", "55", "57", "60",
    "75", "80",
]

# Codes from 1 to 24 count as critical for the next-visit label.
NEXT_CRITICAL_CODES = list(range(1, 25))

# Thresholds for mining critical codes.
CRITICAL_MIN_COUNT = 100
CRITICAL_MIN_PCT_FAIL = 0.7

# Place classes: first hit wins.
PLACE_BAR_TYPES = ["bar", "liquor_store", "night_club"]
PLACE_TAKEOUT_TYPES = ["meal_delivery", "meal_takeaway"]
PLACE_FLAG_TYPES = ["cafe", "bar", "bakery", "meal_takeaway", "meal_delivery", "night_club"]

# Complaint-based inspection types (as cleaned).
COMPLAINT_TYPES = ["complaint", "complaint re inspection", "short form complaint"]

# Risk-model features over a place's history.
HISTORY_FEATURES = [
    "total_prior_inspections", "prior_critical_violations", "prior_total_violations",
    "avg_prior_violations_per_inspection", "prior_failures", "fail_rate",
]

# Sequence columns lagged per business name for next-visit models.
SEQUENCE_COLUMNS = [
    "zip", "facility_category", "inspection_type", "risk", "violation_count",
    "has_violation_7", "has_supervision_violation", "has_violation_38",
]

# Decision tiers of the two-stage classifier, in report order.
DECISION_TIERS = ["confident_fail", "conditional_pass", "pass"]
DEFAULT_DECISION_THRESHOLD = 0.25
DEFAULT_CONFIRM_THRESHOLD = 0.5

# Risk zones of the routed ensemble.
RISK_ZONE_HIGH = 0.75
RISK_ZONE_MEDIUM = 0.5
UNSCORED_ZONE = "Not Enough History to Score"
UNSCORED_STATUS = "Not enough history"
SCORED_STATUS = "Scored"

# Stand-in model scores: (column, multiplier) with score = (id * m mod 1000) / 1000.
STAND_IN_MULTIPLIERS = [
    ("score_lr", 7919),
    ("score_xgb", 104729),
    ("score_rf", 1299709),
    ("score_second", 15485863),
    ("score_low", 32452843),
    ("score_high", 49979687),
]

# Report file names.
DECISION_REPORT_NAME = "risk_report_I{inspector}_{date}_{seed}.csv"   # date as MM-DD-YYYY
RISK_REPORT_NAME = "{inspector}_{tag}_risk_report.csv"

# Monitoring panel range defaults (UTC).
PANEL_START = "2024-10-01 00:00:00+00:00"
PANEL_END = "2025-07-01 00:00:00+00:00"
