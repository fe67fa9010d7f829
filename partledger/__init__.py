"""Spark-native warehouse for truck-part orders recovered from two dirty feeds.

A batch status log and a queue of JSON order messages are cleaned, conformed to one
event schema, folded into one current-state row per order, and published as a star
schema (components, parts, users, orders) with a denormalized view and audits.
"""
