"""Reference SQL (DuckDB dialect) for the entitlement jobs of :mod:`cordon.plans.governance`."""

from __future__ import annotations

from cordon.plans.governance import DEFAULT_READER, NEW_READER

SEEDED_ENTITLEMENTS_SQL = f"""
SELECT user_email, scope_value, can_see_sensitive FROM entitlements
UNION ALL
SELECT '{NEW_READER}', '*', true WHERE NOT EXISTS (SELECT 1 FROM entitlements WHERE user_email = '{NEW_READER}')"""

UPDATED_ENTITLEMENTS_SQL = f"""
SELECT user_email,
       CASE WHEN user_email = '{DEFAULT_READER}' THEN 'HV0003' ELSE scope_value END AS scope_value,
       CASE WHEN user_email = '{DEFAULT_READER}' THEN true ELSE can_see_sensitive END AS can_see_sensitive
FROM entitlements"""
