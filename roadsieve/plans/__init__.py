"""The batch jobs. Apart from the CSV runs in ``silver.run``, each takes a session and the path of an archive.

Jobs that write also take the ``root`` of a lake, and return what they stored. Where a job's result is exact, a
``.sql`` file of the same name states it a second time, for ``roadsieve.crosscheck``.
"""
