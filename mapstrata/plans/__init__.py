"""The batch jobs, by dataset.

A job takes a session and a `source`, which is a folder of tables or an `Inputs`, and returns a DataFrame. A job
that writes also takes a `store`; without one it starts a new store in the cluster's shared folder.
"""
