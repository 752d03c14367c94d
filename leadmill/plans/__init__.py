"""The batch jobs.

Each module holds DataFrame-to-DataFrame steps, followed by the jobs that apply them. A job takes a
session and the folder of landed tables; one that stores tables also takes the warehouse folder.
"""
