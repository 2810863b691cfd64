"""Shared labels, column groups and thresholds used across jobs.

Labels are matched exactly, so their spelling is part of the data format.
"""

BASE = "Base"

# Sectors that a scenario applies to. The first two are also the survey sheet names.
WATER = "Water"
SANITATION = "Sanitation"
BOTH_SECTORS = "Water + Sanitation"
SINGLE_SECTORS = (WATER, SANITATION)

# Target access levels for a scenario: at least basic (ALB) and safely managed (SM).
TARGET_LEVELS = ("ALB", "SM")

# Service levels. Basic and safely managed sum to "at least basic" coverage.
LIMITED = "Limited"
BASIC = "Basic"
SAFELY_MANAGED = "SafelyManaged"
COVERED_STATUSES = (BASIC, SAFELY_MANAGED)

# Indicator labels that require special handling.
WATER_ACCESS = "Water Services, Access, percent of population"
SANITATION_ACCESS = "Sanitation Services, Access, percent of population"
WATER_CAPITAL = "Water Services, Expenditure, Capital"
SANITATION_CAPITAL = "Sanitation Services, Expenditure, Capital"
GDP_MARKET_RATES = "GDP (MER)"
GDP_PURCHASING_POWER = "GDP (PPP)"
POVERTY = "Poverty inferior to $1.90 per day, Log Normal - Percent of Population"
MALNUTRITION = "Malnourished Children - Percent of children"
STUNTING = "Stunting Rate of Children - Percent of age 0-5"
POPULATION = "Population - Millions"

ACCESS_INDICATORS = (WATER_ACCESS, SANITATION_ACCESS)
CAPITAL_INDICATORS = (WATER_CAPITAL, SANITATION_CAPITAL)
CUMULATIVE_INDICATORS = (*CAPITAL_INDICATORS, GDP_MARKET_RATES, GDP_PURCHASING_POWER)
RATE_INDICATORS = (POVERTY, MALNUTRITION, STUNTING)

# Labels containing this substring measure the share of the population with access to a service.
ACCESS_LABEL_SUBSTRING = "Access, percent of population"

# Coverage strictly above this percentage counts as full access.
FULL_ACCESS_THRESHOLD = 99.0

# Lower bound on the baseline progress rate (points per year) when it is used as a divisor.
MIN_BASELINE_RATE = 0.1

START_YEAR = 2020
MILESTONE_YEARS = (2030, 2050)
DASHBOARD_YEARS = (2000, 2100)

# Composite key for a scenario variant, since scenario labels alone are not unique.
VARIANT_KEY = ("scenario", "sector", "access_level")

# A series has one value per year. A null status is a valid key value.
SERIES_KEY = ("country", "indicator", "status", *VARIANT_KEY)
SERIES_YEAR_KEY = (*SERIES_KEY, "year")

# Join key for matching a scenario value to its baseline value.
BASELINE_JOIN_KEY = ("country", "indicator", "status", "year")

# A trajectory is a series summed across statuses.
TRAJECTORY_KEY = ("country", "indicator", *VARIANT_KEY)
