"""The library's operators in one place, under the names users look for.

Sources, filters and projections: ``read_command_log``, ``completed_backups``,
``classify_backups``, ``locate_backup_files``.  Chain selection:
``last_full``, ``last_diff``, ``log_boundary``, ``tail_backups``,
``restore_chain``, ``restore_chain_as_of``, ``audit_restore_chains``.
Script generation: ``restore_commands``, ``restore_script_lines``,
``restore_scripts``, ``write_restore_scripts``.  Job catalogue and script
locations: ``backup_job_steps``, ``extract_backup_directory``,
``resolve_script_paths``, ``normalize_paths``, ``expand_path_tokens``.
Retention: ``list_script_files``, ``expired_script_files``.  Streaming:
``merge_chain_state``, ``maintain_restore_scripts``, ``stream_log_ingest``.
"""

from restorekit.operators.audit import audit_restore_chains
from restorekit.operators.chain import (last_diff, last_full, log_boundary, restore_chain,
                                        restore_chain_as_of, tail_backups)
from restorekit.operators.entries import classify_backups, completed_backups, locate_backup_files
from restorekit.operators.locations import backup_job_steps
from restorekit.operators.locations import backup_step_directories as extract_backup_directory
from restorekit.operators.locations import locate_script_outputs as expand_path_tokens
from restorekit.operators.locations import normalized_script_paths as normalize_paths
from restorekit.operators.locations import script_path_templates as resolve_script_paths
from restorekit.operators.retention import expired_script_files
from restorekit.operators.scripts import restore_commands
from restorekit.operators.scripts import script_lines as restore_script_lines
from restorekit.operators.scripts import scripts as restore_scripts
from restorekit.operators.scripts import write_scripts as write_restore_scripts
from restorekit.sources.command_log import read_command_log
from restorekit.sources.script_share import list_share as list_script_files
from restorekit.streaming.chain_stream import fold_state as merge_chain_state
from restorekit.streaming.chain_stream import start_chain_stream as maintain_restore_scripts
from restorekit.streaming.log_ingest import start_log_ingest as stream_log_ingest

__all__ = [
    "audit_restore_chains", "backup_job_steps", "classify_backups", "completed_backups",
    "expand_path_tokens", "expired_script_files", "extract_backup_directory", "last_diff", "last_full",
    "list_script_files", "locate_backup_files", "log_boundary", "maintain_restore_scripts",
    "merge_chain_state", "normalize_paths", "read_command_log", "resolve_script_paths", "restore_chain",
    "restore_chain_as_of", "restore_commands", "restore_script_lines", "restore_scripts",
    "stream_log_ingest", "tail_backups", "write_restore_scripts",
]
