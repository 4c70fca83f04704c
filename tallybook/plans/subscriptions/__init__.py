"""Subscription service analytics: sign-ups, plan selection, payments and churn."""
