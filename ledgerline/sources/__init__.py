"""Readers: delivered sales messages, text files of sales lines, the cell store
and the rule catalog. All readers declare their schema; none infers one."""
