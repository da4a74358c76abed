"""Run a job from the command line: `python -m trackloom JOB DATA_DIR [options]`."""

from trackloom.cli import main

if __name__ == "__main__":
    main()
