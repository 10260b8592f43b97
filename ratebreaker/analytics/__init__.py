"""Batch reports on recorded traffic and on the state write log.

Parameters named `records` take raw records. Parameters named `messages` take the output of
`ratebreaker.operators.messages.filter_device_messages`: records that have a device token.
"""
