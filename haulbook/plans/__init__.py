"""The marketplace's jobs: reports, calendars, audits, matching, pricing, validation."""
