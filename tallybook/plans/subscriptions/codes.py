"""Plan ids and names used in the source tables."""

TRIAL = 0
BASIC_MONTHLY = 1
PRO_MONTHLY = 2
PRO_ANNUAL = 3
CHURN = 4

MONTHLY_PLANS = (BASIC_MONTHLY, PRO_MONTHLY)
PAID_PLANS = (BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)

ANNUAL_PLAN_NAME = "pro annual"
CHURN_PLAN_NAME = "churn"
