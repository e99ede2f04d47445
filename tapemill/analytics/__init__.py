"""Market analytics on current bars, company profiles and daily crypto rows."""
