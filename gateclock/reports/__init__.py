"""Tables for the report pages. Most aggregate facts or mart rows rather than individual flights."""
