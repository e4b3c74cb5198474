"""Signed-in user activity: date lists per browser, activity bitmasks, and reports on both."""
