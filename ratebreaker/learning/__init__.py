"""Models of normal traffic: baselines, forecasts, scoring and device classification.

As in `ratebreaker.analytics`, `messages` holds the records that identify a device, along with the
device token.
"""
