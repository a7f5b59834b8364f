"""Jobs: each reads named tables from a folder and returns its result as a DataFrame.

Jobs that write files or tables put them under the session's shared work root (see
``quire.session``) in a fresh folder per run, and return a DataFrame over what they wrote.
"""
