"""Recruiter earnings and pay dates: commissions, bonuses, overrides and draws."""
